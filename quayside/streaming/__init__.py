"""Structured Streaming jobs. Each takes streaming DataFrames and checkpoints its progress to a folder."""
