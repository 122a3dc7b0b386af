"""Batch jobs. Each takes paths and a run time, and is safe to rerun after an interruption."""
