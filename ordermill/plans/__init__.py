"""End-to-end pipelines: daily refresh, gated releases, partial rebuilds and incremental loads."""
