"""Jobs that process time series from monitored resources."""
