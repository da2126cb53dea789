"""DataFrame operators: filters, joins, aggregations, windows, data-quality
checks, repeatable sampling, store matching and experiment statistics."""
