"""Structured Streaming jobs. None uses a watermark: new wells backfill years of data, so late rows must be kept."""
