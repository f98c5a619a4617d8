"""Lightweight models for load planning. They train on Spark, and all randomness is seeded."""
