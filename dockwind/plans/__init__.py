"""End-to-end batch jobs that land, load and model the feeds."""
