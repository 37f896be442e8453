"""Domain queries and whole jobs.

Each query is a function ``(spark, data_dir, **params) -> DataFrame`` that
reads the input tables from ``data_dir`` and returns its result lazily where
it can.  Jobs chain queries, write their tables under an output folder and
return the rows of their final step.
"""
