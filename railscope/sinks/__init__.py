"""Writers: Parquet, JSON lines, text or topics, JDBC tables, key-value hashes, counters."""
