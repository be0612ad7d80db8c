"""Readers: Parquet tables, delivered delimited files and Spark's CSV reader."""
