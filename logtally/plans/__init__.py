"""Whole jobs: each takes DataFrames (or a table folder) and returns the job's result."""
