"""Record operators: transforms, aggregates, joins, windows, offsets."""
