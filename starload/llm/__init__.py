"""Operators that turn crawled pages and raw text into training data.

Each module holds one operator on DataFrames and the job that runs it over a
folder of tables.  Nothing outside this package imports it.
"""
