"""Spark jobs that measure social-media attention to traded tokens and relate it to prices."""

__version__ = "0.1.0"
