"""Structured Streaming queries for the detection, load and report jobs."""
