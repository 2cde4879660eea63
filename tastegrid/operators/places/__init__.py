"""Geospatial operators for restaurants: city clustering, reverse geocoding, nearest neighbors and market reports."""
