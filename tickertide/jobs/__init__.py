"""Restartable batch jobs that run the core transformations against persistent tables."""
