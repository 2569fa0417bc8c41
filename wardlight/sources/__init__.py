"""Readers that load stored tables, feed documents and scan reports as typed DataFrames."""
