"""Live reports on Structured Streaming: running totals from the raw record stream."""
