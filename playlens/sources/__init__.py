"""Readers and writers: tables, the raw NDJSON zone, the processed table, CSV."""
