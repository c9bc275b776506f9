"""Structured Streaming versions of the refresh and scoring jobs."""
