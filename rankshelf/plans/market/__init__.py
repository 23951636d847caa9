"""Market analysis of all brands, including competitors, based on ranked product cards from the raw pages."""
