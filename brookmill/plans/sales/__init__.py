"""Point-of-sale data, which arrives as CSV files for batch loads and as JSON lines for streaming."""
