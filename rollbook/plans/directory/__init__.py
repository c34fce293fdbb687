"""Jobs that process crawled pages from a company directory."""
