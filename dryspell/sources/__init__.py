"""Sources and sinks: buckets of station files, topics, Parquet tables and SQL databases."""
