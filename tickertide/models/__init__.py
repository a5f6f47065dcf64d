"""Forecasts, clusters, similarity search and manipulation alerts."""
