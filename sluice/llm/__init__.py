"""Operators that prepare text collections for training language models.

Each module holds one operator on DataFrames; `queries` applies them to
whole tables. Nothing outside this package imports it."""
