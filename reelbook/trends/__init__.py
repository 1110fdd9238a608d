"""Genre comparisons and trends over time."""
