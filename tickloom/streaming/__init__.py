"""Structured Streaming jobs for quotes, ticks, bars and order events."""
