"""Aggregate reports on sales, customers, products and fulfilment. Sums ignore nulls and default to 0."""
