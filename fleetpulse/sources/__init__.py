"""Data access for input tables, configuration and the store."""
