"""Readers for the log bus and the small dimension tables, batch and streaming."""
