"""Structured Streaming ingest: keyed upserts, append-only feeds and boards refreshed per batch."""
