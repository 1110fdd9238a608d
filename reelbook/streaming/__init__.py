"""Structured Streaming jobs that incrementally maintain tables and rankings.

These jobs don't use watermarks: late-arriving rows are never dropped, and results are independent
of arrival order and micro-batch boundaries.
"""
