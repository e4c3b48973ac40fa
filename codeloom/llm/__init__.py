"""Prepare text corpora for language-model training: cleaning, deduplication, mixing and sharding.

Nothing else in the library depends on this package. `plans` provides a ready-made job for each operator.
"""
