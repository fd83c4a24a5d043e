"""Reading and writing tables: Parquet, delimited text, JDBC, and version checkpoints."""
