"""Structured Streaming jobs that keep the stores up to date and resume from a checkpoint."""
