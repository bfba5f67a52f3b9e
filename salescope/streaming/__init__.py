"""Structured Streaming jobs over arriving sales exports."""
