"""Reusable DataFrame steps: filters, joins, aggregates, ordering, cleaning and profiling."""
