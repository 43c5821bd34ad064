"""Classifiers, cross-validation, hyperparameter tuning and model persistence."""
