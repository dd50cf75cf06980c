"""Spark jobs that build a validated warehouse and reports from polled bike and weather feeds."""

__version__ = "0.1.0"
