"""Small helpers that run inside Python tasks, on one file or one size-checked graph at a time."""
