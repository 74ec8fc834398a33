"""Logistic regression, trained with aggregation passes over the full table.

These passes dominate the cost on a cluster, so every optimiser is designed to minimise them, and models trained on
the same rows (folds, penalties, schedules) share each pass.
"""
