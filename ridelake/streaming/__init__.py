"""Structured Streaming jobs: continuous feed landing and live hourly winners."""
