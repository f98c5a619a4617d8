"""Test data and sequential, pure-Python reference implementations of the jobs."""
