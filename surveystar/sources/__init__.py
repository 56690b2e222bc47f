"""Readers and writers: CSV exports, rate snapshots, landing listings, JDBC and Parquet sinks."""
