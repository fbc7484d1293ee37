"""Reusable DataFrame operators: keyed upserts, IP ranges, sessions, sequences, graphs, sketches."""
