"""DataFrame-to-DataFrame transformations that never modify tables and are independent of table locations."""
