"""Search phrase analysis: watchlist selection and product overlap between phrases."""
