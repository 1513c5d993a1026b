"""Data quality audits to run on the feeds before downstream use."""
