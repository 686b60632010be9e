"""Whole jobs, grouped by subject."""
