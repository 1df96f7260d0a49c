"""Reusable cube operators; each takes and returns DataFrames."""
