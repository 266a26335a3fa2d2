"""Batch operators that transform transaction DataFrames into result DataFrames."""
