"""Customer profiles: lookup table, JSON parsing and identity resolution."""
