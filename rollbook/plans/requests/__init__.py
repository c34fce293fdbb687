"""Jobs that resolve and apply users' API requests in bulk."""
