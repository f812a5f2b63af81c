"""Storage I/O for file archives, Parquet tables and scratch space."""
