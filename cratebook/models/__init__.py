"""Predictions, segments, recommendations and plans learned from order history."""
