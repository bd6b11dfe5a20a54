"""Reports on the loaded reviews: ratings, trends over time and reviewer behavior."""
