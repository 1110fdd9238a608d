"""The collaboration graph of people credited on the same title."""
