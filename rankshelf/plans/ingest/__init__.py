"""Parse raw result pages into ranked product cards and load impressions into the warehouse."""
