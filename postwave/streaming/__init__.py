"""Structured Streaming jobs: landing the topic, normalising it, and keeping rollups current."""
