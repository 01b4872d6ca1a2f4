"""Structured Streaming jobs for the crawl services and their live monitoring."""
