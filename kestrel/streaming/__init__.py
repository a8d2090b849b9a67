"""Structured Streaming jobs: current-rating upsert and spam scoring."""
