"""Reusable DataFrame operators: skew-safe ordering, interval overlap, graph walks, sketches."""
