"""Analysis of the page-level and host-level link graphs."""
