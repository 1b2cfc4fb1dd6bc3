"""Readers and writers: Parquet tables, per-well CSV, databases, snapshots, models and reports."""
