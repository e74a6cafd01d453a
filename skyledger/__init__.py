"""City weather on Spark: ingestion, a star schema, data quality reports and climate comparisons."""

__version__ = "0.1.0"
