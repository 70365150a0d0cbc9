"""Readers for landed files and the stored tables."""
