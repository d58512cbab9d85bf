"""Approximate aggregates with stated error bounds: distinct counts, percentiles, heavy hitters."""
