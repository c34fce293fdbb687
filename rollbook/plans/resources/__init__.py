"""Jobs that list, search, join and validate the cloud resource inventory."""
