"""Skew-tolerant DataFrame operators. Each stays distributed when a single key holds a large share of the rows."""
