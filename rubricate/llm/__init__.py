"""Operators that turn raw text collections into training data for language models.

Each operator reads only the columns that its docstring names, so other columns may have any name.
Operators that report return one row for every input row, repeated rows included. Operators that
filter or rewrite return the input's own columns. An empty table gives an empty result.
"""
