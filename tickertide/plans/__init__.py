"""Core DataFrame transformations: cleaning, metrics, prices and leaderboards."""
