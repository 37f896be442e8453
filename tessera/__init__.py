"""tessera: analytics operators and jobs on Spark DataFrames.

Raw records (delimited lines, whole mail files, event logs) are parsed into
typed DataFrames, cleaned, joined and aggregated, profiled with statistics,
turned into features, fed to Spark ML estimators, and evaluated, all without
leaving the cluster.  Subpackages:

* ``sources``   - table readers with declared schemas, text-file readers.
* ``functions`` - column expressions (integer validation, text cleaning).
* ``operators`` - reusable DataFrame -> DataFrame operators (ranking,
  statistics, sampling, evaluation, itemsets, tree introspection).
* ``plans``     - the domain queries and whole jobs built from them.
* ``streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
