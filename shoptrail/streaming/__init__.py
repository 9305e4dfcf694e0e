"""Streaming jobs that incrementally update tables as feed files land in an inbox directory."""
