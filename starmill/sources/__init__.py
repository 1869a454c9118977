"""Readers and writers for CSV exports, Parquet feeds, warehouse tables and scratch space."""
