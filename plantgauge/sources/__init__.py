"""Readers and writers for input tables, CSV files, the warehouse and incrementally updated tables."""
