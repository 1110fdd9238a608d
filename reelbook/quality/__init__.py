"""Data quality checks for missing, invalid and duplicate data in the stored catalogue."""
