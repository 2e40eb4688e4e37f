"""Reading and writing tables: named Parquet tables, raw JSON Lines files,
partitioned layer folders and catalog registration."""
