"""Data ingestion and export: service calls, response parsing, Parquet inputs and CSV files."""
