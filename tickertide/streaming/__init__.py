"""Structured Streaming jobs. None sets a watermark, because late data must be processed regardless of age."""
