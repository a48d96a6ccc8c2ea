"""Relational, statistical and clustering operators over DataFrames."""
