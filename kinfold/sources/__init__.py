"""Feed readers and result writers for Parquet, CSV, JDBC and versioned tables."""
