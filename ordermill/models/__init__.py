"""Data models that transform raw tables in three layers: staging, enrichment and marts."""
