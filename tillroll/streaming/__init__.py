"""Structured Streaming versions of the marts."""
