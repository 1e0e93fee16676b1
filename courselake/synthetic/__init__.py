"""Synthetic tables of any size that satisfy all schema constraints, for demos and load tests.

Values are derived by hashing the seed and the row's key, so the same seed produces the same rows on any cluster.
"""
