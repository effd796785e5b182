"""Batch jobs that read and write data at the given storage locations."""
