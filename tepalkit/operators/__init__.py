"""Operators that take DataFrames and column names and are independent of the storage layout."""
