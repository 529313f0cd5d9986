"""The calculations, each a function from DataFrames to a DataFrame."""
