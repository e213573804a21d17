"""DataFrame operators: ordering, joins, balances, checks, loads and graphs."""
