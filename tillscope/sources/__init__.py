"""Reading and writing tables: CSV, Parquet, JSON and JDBC."""
