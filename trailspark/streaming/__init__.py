"""Continuous loading of trajectory uploads with Structured Streaming."""
