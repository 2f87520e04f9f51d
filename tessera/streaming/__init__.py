"""Structured Streaming jobs: continuous feed ingest, payment routing and running route totals."""
