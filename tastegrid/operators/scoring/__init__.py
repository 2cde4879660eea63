"""Operators that derive aspect ratings, user weights and recommendations from scored sentences."""
