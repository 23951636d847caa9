"""Track where brands rank in a marketplace's search, from raw result pages to reports, on Spark."""

__version__ = "0.1.0"
