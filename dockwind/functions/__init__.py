"""Column expressions for value formats, timestamps, JSON parsing, keys, paths and geometry."""
