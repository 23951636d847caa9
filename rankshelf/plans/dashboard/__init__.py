"""Build and publish dashboard datasets: hourly trends, filtered cards and the product-by-query matrix."""
