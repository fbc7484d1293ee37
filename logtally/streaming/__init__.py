"""Structured Streaming jobs: keyed upsert sinks, alarm streams, rule streams, dedupe and sessions."""
