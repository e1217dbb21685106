"""DataFrame transformations that make up the recommendation pipeline."""
