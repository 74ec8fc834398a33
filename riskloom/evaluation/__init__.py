"""Evaluation of scores and predictions. All metrics take grouping columns, so one pass covers every model and fold."""
