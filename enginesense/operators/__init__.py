"""Distributed operators: statistics, preparation, splits, models, metrics."""
