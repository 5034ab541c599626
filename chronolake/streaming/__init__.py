"""Structured Streaming: keyed upserts, landed copies, CSV ingest and a continuous GMV report."""
