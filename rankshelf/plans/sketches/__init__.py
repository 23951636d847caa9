"""Approximate metrics from mergeable, bounded-size sketches, which avoid shuffling raw rows."""
