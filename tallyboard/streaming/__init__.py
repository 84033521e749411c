"""Structured Streaming jobs over board exports and landed API pages."""
