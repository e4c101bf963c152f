"""Reading and writing tables: Parquet folders, CSV files, JDBC, and the warehouse store."""
