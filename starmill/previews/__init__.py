"""Previews of individual rules and steps on real feeds, for tracing a value or testing a change before a load."""
