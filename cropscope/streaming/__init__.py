"""Structured Streaming ingests of production elements and climate files."""
