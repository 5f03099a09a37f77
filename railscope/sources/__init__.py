"""Readers: stored tables, raw text, JDBC increments, streams and key-value snapshots."""
