"""Gradient-boosted trees on MLlib: training, cross-validation and hyperparameter search."""
