"""Reports on crawl health, the archive and archived sites."""
