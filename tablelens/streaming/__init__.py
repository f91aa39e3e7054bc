"""Structured Streaming jobs: landed-file ingest, keyed upserts, running counts, scoring."""
