"""Lazy transformations shared across analyses: titles by genre, credits and person names."""
