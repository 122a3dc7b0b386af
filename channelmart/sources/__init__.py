"""Readers and writers: folder trees, the JSON lake, detection CSV files and stored tables."""
