"""Structured Streaming jobs that keep warehouse tables current between batch runs."""
