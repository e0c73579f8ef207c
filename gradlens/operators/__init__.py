"""Reusable DataFrame operators; column names and values are parameters."""
