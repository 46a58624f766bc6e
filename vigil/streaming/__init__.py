"""Structured Streaming jobs: ingest, usage metering, daily counters and rate limits."""
