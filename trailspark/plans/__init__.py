"""Whole jobs and reports over a dataset root, as lazy DataFrames."""
