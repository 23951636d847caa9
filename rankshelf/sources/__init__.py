"""Data sources and sinks: Parquet directories, a relational database and the marketplace's services."""
