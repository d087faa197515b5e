"""Shared storage utilities: scratch space, hourly partitioning and tables with atomic commits."""
