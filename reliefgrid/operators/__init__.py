"""Reusable DataFrame transformations for reshaping, matching, geocoding and reporting."""
