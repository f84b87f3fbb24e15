"""Storage layer: the Parquet store, CSV exports, the SQL table and scratch tables."""
