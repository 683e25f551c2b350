"""Churn models: inputs, holdout split, training, persistence and explanations."""
