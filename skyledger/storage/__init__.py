"""Result storage: shared scratch space and Parquet tables with crash-safe writes."""
