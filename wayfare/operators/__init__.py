"""Reusable table operators composed from Spark's built-in DataFrame API."""
