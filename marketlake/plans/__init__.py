"""End-to-end runs: API ingest, the hourly refresh and its backfill."""
