"""Reusable DataFrame operators: flattening, skew-aware windows, quantiles and graph algorithms."""
