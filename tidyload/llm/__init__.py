"""Operators that turn crawled documents into training data.

Each module holds one operator as plain functions from DataFrames to
DataFrames, and one job that applies it to a folder of tables.  Nothing else
in the library imports this package.
"""
