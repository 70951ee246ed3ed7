"""Data sources and storage: folders, workbooks and Parquet tables."""
