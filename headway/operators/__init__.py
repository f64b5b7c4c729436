"""DataFrame operators: snapshots, dimension loads, joins, aggregates and quality reports."""
