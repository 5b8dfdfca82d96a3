"""Transformations from DataFrames to DataFrames. They know nothing of where the rows are stored."""
