"""Jobs for asset configuration history: point-in-time snapshots, diffs and schemaless JSON bodies."""
