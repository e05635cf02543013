"""Reusable DataFrame operators: numbering, sampling, joins, model and ranking."""
