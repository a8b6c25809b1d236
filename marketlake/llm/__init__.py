"""Operators that prepare text for training language models.

Every module holds one operator: a function from DataFrames to a DataFrame,
plus the job that applies it to the tables of a data folder.
"""
