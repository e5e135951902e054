"""Batch jobs that populate the data lake: ingestion, the organized layer, three star schemas and curated datasets."""
