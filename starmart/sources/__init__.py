"""Connectors: the only code that reads or writes storage."""
