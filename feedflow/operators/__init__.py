"""General-purpose, skew-tolerant DataFrame operators. None needs a whole group in one task."""
