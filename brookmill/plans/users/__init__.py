"""Users: current rows and full history from a change feed with deletes and truncates."""
