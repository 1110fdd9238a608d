"""Genre, title and person rankings, the main outputs built from the catalogue."""
