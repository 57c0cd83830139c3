"""Structured Streaming versions of the reports and feed maintenance jobs."""
