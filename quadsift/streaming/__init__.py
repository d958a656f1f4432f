"""Structured Streaming versions of the jobs, fed by arriving dump lines."""
