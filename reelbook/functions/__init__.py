"""Column expressions for the lists, years, ratings and raw fields of a catalogue."""
