"""DataFrame operators: each takes DataFrames and column names and returns a
DataFrame, leaving the physical plan to Catalyst."""
