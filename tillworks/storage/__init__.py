"""Output storage: environments, their layers of versioned Parquet tables, and shared scratch space."""
