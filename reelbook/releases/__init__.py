"""Validate and load a new release, diff it against the stored tables and merge it."""
