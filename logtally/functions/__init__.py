"""Column-level building blocks: JSON decoding, event-time arithmetic, IP parsing, text keys."""
