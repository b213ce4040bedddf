"""Incremental jobs: keyed tables merged batch by batch, and file streams."""
