"""Batch jobs that read from an input directory and write tables to an output directory."""
