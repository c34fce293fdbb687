"""Jobs that process business locations from a public registry's raw JSON records."""
