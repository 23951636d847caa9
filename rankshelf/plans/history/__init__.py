"""Jobs that append to, repair, compact, summarize and export the `positions` history."""
