"""Pricing analysis: price levels, price history and the effect of price on rank."""
