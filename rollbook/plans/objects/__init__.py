"""Jobs that process object store listings: replication, batch operations and inventory reports."""
