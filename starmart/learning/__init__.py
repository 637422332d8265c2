"""Predictions, forecasts, recommendations and segments learned from the warehouse."""
