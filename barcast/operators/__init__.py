"""DataFrame-to-DataFrame operators: dedup, indicators, ordering, joins and reports."""
