"""Storage for output and intermediate tables: Parquet on any Hadoop-compatible file system."""
