"""Structured Streaming jobs over delivered files, live snapshots and round results."""
