"""Monitoring computations: every function maps DataFrames to a DataFrame."""
