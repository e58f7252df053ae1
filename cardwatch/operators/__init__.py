"""Skew-resistant DataFrame operators that keep results exact and partitions balanced on hot keys."""
