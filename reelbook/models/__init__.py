"""Prediction, clustering and recommendation models fitted to the catalogue."""

# Models are trained on titles that start before this year and evaluated on the later ones.
SPLIT_YEAR = 2020
