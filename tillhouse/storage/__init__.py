"""Storage backends: a Parquet warehouse, a relational database, and shared scratch space."""
