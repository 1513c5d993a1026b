"""File sources for in-place queries, streaming reads and exactly-once ingestion into tables."""
