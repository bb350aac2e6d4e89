"""Structured Streaming jobs that incrementally update output tables as log rows and events arrive."""
