"""Data quality reports on missing, invalid and duplicate data in the feeds, city registry and history store."""
