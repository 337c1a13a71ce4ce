"""Structured Streaming versions of the cleaning, metric, rule and feed jobs."""
