"""Readers: the table folder, JSON export elements and fetched listing pages."""
