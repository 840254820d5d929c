"""Readers and writers for input tables, raw files, saved models and checkpoint state."""
