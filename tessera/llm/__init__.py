"""Operators for preparing language-model training text.

Each module holds one operator on DataFrames and the query that applies it to
a folder of tables.  Nothing else in the library imports this subpackage.
"""
