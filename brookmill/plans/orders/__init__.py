"""Orders: ingestion, enrichment, data quality rules, running totals and maintenance of the largest table."""
