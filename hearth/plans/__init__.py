"""Reports composed from the cube operators; DataFrames in, DataFrames out."""
