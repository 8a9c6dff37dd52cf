"""DataFrame-level operators used by the table and load jobs."""
