"""Whole jobs: each reads a data folder of input tables and returns a result DataFrame."""
