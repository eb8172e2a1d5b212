"""Readers and writers: Parquet and JDBC tables, the append-only trip store
and the versioned summary snapshots."""
