"""Models trained on the crawl log and the archive."""
