"""DataFrame operations that Spark lacks, or only supports by moving all data to a single partition."""
