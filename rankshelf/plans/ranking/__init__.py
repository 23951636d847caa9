"""Rank trends of tracked products and brands over time."""
