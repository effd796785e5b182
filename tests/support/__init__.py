"""Shared test utilities: test data builders, pure-Python reference implementations and comparison helpers."""
