"""Recommender analytics, implemented as DataFrame transformations."""
