"""Dimensions and reports on videos, channels, categories, tags and feeds."""
