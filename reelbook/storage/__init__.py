"""Storage for intermediate tables and published job output."""
