"""Jobs for the row store reconstructed from the change log: exports, cleanup, views and typed tables."""
