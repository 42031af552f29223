"""Batch jobs that load the store and write reports."""
