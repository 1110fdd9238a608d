"""Approximate aggregations using sketches whose size is independent of the catalogue size."""
