"""DataFrame operators: cleaning, profiling, modeling, joins, checks, code lists, reports."""
