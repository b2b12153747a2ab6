"""Readers and writers: landing lines in, Parquet / CSV / JSON lines out."""
