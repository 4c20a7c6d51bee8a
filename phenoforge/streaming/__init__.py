"""Streaming jobs: curated tables, load monitoring, late-row quarantine and running case counts."""
