"""I/O for the raw zone, Parquet tables, the catalog and shared scratch space."""
