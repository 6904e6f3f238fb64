"""Approximate aggregations with documented error bounds, computed from fixed-size sketches."""
