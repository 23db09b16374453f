"""Structured Streaming versions of the request, attendance and audit jobs."""
