"""Reports on bike availability, weather, and the relationship between them."""
