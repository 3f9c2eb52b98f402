"""Reading, registering, loading and exporting tables."""
