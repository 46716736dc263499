"""DataFrame-in, DataFrame-out operators: filters, joins, aggregates, rankings and neighbour search."""
