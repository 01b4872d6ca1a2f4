"""I/O for input tables, persisted state, queue dumps, page buckets and HTTP."""
