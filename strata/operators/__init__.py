"""Reusable DataFrame operators: cleansing, joins, windows, aggregates and quality checks."""
