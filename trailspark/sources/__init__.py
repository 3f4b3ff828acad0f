"""Inputs: dataset tables, stored GPX objects, the decoded point feed, reference data."""
