"""Incremental jobs for inputs that keep arriving."""
