"""Typed table reads and the snapshot store that publishes batch results."""
