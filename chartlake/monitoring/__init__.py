"""Alerts and reliability reports over metrics and run history."""
