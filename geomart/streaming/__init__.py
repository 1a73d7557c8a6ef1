"""Structured Streaming jobs that keep marketplace results up to date incrementally."""
