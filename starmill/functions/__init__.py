"""Column expressions for data cleansing, using only built-in Spark functions."""
