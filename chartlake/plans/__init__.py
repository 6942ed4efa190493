"""Batch jobs that process raw JSON through the bronze, silver, gold and maintenance stages."""
