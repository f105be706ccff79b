"""Approximate aggregations using mergeable, bounded-size sketches, and deterministic sampling."""
