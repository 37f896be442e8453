"""Reusable DataFrame operators.  Each takes DataFrames and column names and
returns a DataFrame; none collects data-sized results to the driver."""
