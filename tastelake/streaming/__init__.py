"""Structured Streaming jobs over the raw inputs: running counts, daily and hourly
aggregates, latest-version ratings, de-duplication and landing-zone ingestion."""
