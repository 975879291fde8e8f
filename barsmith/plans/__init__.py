"""Batch jobs, from feed ingestion to the serving table refresh."""
