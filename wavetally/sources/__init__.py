"""CSV and Parquet publication readers, and table storage."""
