"""Streaming jobs that incrementally update tables as responses arrive and resume after restarts."""
