"""Keeping the graph current from an edit feed with Structured Streaming."""
