"""Reading and writing: Parquet tables, CSV data sets, landing folders and relational databases."""
