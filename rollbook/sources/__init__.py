"""Data I/O: input schemas, file formats, output tables and replay of stored streams."""
