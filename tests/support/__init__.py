"""Test helpers: synthetic tables, result comparisons and pure-Python reference implementations."""
