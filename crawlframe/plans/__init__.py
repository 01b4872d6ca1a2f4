"""Restartable batch jobs that compose the operators and persist their state in a folder."""
