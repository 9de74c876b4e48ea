"""Structured Streaming jobs: streaming play dedupe and daily totals, streaming
ingest of fetched responses, and the incremental refresh of the processed table."""
