"""DataFrame operators: cleaning, quality checks, joins, click counts, contracts."""
