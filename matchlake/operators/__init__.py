"""Reusable DataFrame transformations: flattening, merging, validation, ordering and graph algorithms."""
