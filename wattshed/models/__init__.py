"""Regression models, the isolation forest and the recursive forecaster."""
