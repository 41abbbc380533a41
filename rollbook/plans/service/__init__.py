"""Batch and streaming jobs that run the profile service and its ingestion steps."""
