"""Library tests. ``TEST_DATA_DIR`` must point to the directory containing sf0.001 to sf0.1."""
