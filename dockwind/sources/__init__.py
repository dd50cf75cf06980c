"""Readers for the input tables, the landing zone and replayed streams."""
