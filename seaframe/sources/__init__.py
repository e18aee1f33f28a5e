"""Reading and writing tables: stored Parquet tables, uploaded CSV lines and exports."""
