"""Read and write date-partitioned Parquet datasets on any Hadoop-compatible store."""
