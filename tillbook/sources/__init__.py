"""Data sources: topics, dumps, archived logs and Parquet tables."""
