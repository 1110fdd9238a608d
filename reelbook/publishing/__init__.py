"""Tables and files derived from the catalogue for downstream consumers."""
