"""Data sources and storage: landing folders, archives and Parquet tables."""
