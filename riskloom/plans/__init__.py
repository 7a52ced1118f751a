"""Batch jobs. Each takes DataFrames and an output directory, and returns a table and a report."""
