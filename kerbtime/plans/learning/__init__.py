"""Prediction and clustering models trained on observed service data."""
