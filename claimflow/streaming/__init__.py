"""Structured Streaming versions of the loads, fed by landed files as they arrive."""
