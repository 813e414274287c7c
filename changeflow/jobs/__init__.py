"""Batch jobs that read data, apply operators and commit the result. All are safe to rerun."""
