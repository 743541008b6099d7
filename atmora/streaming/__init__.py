"""Structured Streaming jobs fed by landed responses."""
