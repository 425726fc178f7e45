"""Storage for warehouse layers, their Parquet tables and shared scratch space."""
