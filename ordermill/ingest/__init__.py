"""Data ingestion: load valid records and quarantine invalid ones."""
