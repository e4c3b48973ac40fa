"""Readers and writers: Parquet tables, checkouts, event logs, the broker and the stores."""
