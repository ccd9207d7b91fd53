"""DataFrame operators: cleaning, port tagging, profiling, tracks, joins, statistics."""
