"""DataFrame operators: checks, quantiles, contracts, freshness and load history."""
