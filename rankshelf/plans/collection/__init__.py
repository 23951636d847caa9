"""Hourly collection: watchlists, city lookups, page requests and landing raw responses."""
