"""Structured Streaming jobs: serving verdicts and monitoring the topics."""
