"""DataFrame operators: each takes and returns DataFrames and composes through ``df.transform``."""
