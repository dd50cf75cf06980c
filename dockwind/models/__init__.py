"""Warehouse models: staging, readings, dimensions and facts."""
