"""DataFrame operators: cleaning, joins, popularity, scoring, ranking, metrics, reports."""
