"""Approximate aggregations with known error bounds, computed from compact, mergeable sketches."""
