"""Batch jobs that modify stored data: history store ingestion and maintenance, and the star schema build."""
