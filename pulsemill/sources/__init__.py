"""Data sources and sinks: schemas, Parquet tables, text files, databases and the outbox."""
