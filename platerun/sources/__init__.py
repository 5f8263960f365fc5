"""Data sources: the order topic and the Parquet input tables."""
