"""Sources: Parquet tables, delivered text/CSV files and catalog tables."""
