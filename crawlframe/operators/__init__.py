"""Crawl steps implemented as DataFrame transformations."""
