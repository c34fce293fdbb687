"""Jobs that copy, query and aggregate service logs. Redelivered entries are deduplicated unless noted otherwise."""
