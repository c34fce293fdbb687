"""Detect sensitive data in text and tables, and evaluate the findings."""
