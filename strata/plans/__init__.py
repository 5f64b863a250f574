"""Composed plans: silver and gold tables, quality checks, reports, loads and merges."""
