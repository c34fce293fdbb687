"""Structured Streaming jobs that update tables incrementally.

Each job stores its checkpoint alongside its output and tags every write with the batch ID, so it can
be stopped or lose executors at any time and resume without losing or duplicating rows.
"""
