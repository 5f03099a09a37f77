"""railscope: fault analytics for high-speed-rail telemetry on Apache Spark.

The package turns raw train-protection telemetry (log lines, binary wire
messages or a stored Parquet table) into cleansed records, fault-count
reports by many dimensions, live running totals, and per-train profiles.
Every step is a ``DataFrame -> DataFrame`` function so the same definition
serves batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
