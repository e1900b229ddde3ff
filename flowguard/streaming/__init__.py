"""Structured Streaming jobs over scorer output: alerts, live run metrics, hourly volume."""
