"""Structured Streaming jobs: hourly position counts, flown distance per aircraft,
review totals per business and typed ingest of raw business lines."""
