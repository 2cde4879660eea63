"""Utilities for running jobs reliably on large, skewed data, including scratch tables, joins and rankings."""
