"""Table readers and writers for Parquet, CSV and the shared scratch directory."""
