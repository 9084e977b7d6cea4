"""Streaming jobs that ingest files as they arrive.

A correction may arrive a year after its bar, so no job uses a watermark or drops late data.
History is stored in tables to avoid unbounded operator state. Spark's checkpoint tracks processed
files and every update is idempotent, so a job stopped at any point resumes without data loss or
duplicates.
"""
