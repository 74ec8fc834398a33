"""Fraud detection pipelines: the features, models and operator order for each job."""
