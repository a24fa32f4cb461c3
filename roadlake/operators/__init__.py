"""Batch jobs over the stored feeds, broker archives and observations.

Each operator is a function from DataFrames to a DataFrame, built from Spark's
own relational operators so that Catalyst prunes, pushes down and plans it.
"""
