"""Input schemas and I/O for Parquet, CSV, JDBC and tables persisted by jobs."""
