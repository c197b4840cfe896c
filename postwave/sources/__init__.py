"""Readers and writers for the topic, the feed captures and the rollup store."""
