"""Entity resolution for products with multiple titles. The history identifies products only by brand and title."""
