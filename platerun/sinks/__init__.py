"""Output sinks: keyed Parquet tables, relational databases and the document index."""
