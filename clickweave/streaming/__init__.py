"""Structured Streaming jobs that incrementally update training tables as events arrive."""
