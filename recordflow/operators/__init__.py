"""DataFrame operators: records, conforming, joins, aggregates, sketches, ordered scans, user functions, flow and SQL."""
