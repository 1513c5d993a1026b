"""Employee records, which arrive in small inserts and so require regular table maintenance."""
