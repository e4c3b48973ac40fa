"""Batch jobs that take DataFrames, write their outputs and return a report."""
