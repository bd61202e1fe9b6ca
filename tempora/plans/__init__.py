"""Ready-made jobs over a folder of feed tables."""
