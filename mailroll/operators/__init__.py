"""Operators of the report: tracking summaries, joins, measures, lookups and sinks."""
