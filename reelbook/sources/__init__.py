"""Readers for stored tables and for the tab-separated files of a release."""
