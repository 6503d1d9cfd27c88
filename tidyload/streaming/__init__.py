"""Structured Streaming versions of the loads and of two live reports."""
