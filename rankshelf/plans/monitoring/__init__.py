"""Data collection monitoring: worker logs, coverage, latency and payload schema drift."""
