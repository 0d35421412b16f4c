"""Readers for the landed payload tables and the current-state views over them."""
