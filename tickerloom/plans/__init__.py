"""Batch jobs that load the raw table, build and refresh the marts, and run the daily pipeline."""
