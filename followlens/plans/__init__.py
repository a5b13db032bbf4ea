"""The analyses, as functions from DataFrames to a result DataFrame."""
