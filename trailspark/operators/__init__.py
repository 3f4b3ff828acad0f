"""Scalable DataFrame operators: series windows, motion, activity blocks."""
