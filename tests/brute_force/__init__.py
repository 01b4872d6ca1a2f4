"""Brute-force Python reference implementations of the jobs. They share no code or algorithms with the library."""
