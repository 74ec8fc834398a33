"""Nearest-neighbour search, imputation and classification."""
