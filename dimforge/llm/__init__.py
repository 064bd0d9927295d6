"""Preparation of training text: language, duplicates, contamination, personal data, licences,
token counts, packing, tool calls and nearest neighbours.

Operators take DataFrames and column names and return DataFrames.  ``jobs`` holds the
runnable ``(spark, data_dir)`` form of each.
"""
