"""Incremental jobs over order lines read as a stream."""
