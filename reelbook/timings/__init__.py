"""Benchmarks for the rankings and summaries of the timings log."""
