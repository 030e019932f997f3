"""Output storage: Parquet tables, scratch space, relational databases and map files."""
