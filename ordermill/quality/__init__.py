"""Data quality: declarative checks, failing records, and trends across runs."""
