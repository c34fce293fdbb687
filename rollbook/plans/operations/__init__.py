"""Jobs that process polling records of long-running operations."""
