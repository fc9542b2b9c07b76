"""Operators that prepare web pages and documents as training data for language models.

Each operator takes and returns DataFrames. Unless documented otherwise, it preserves all input rows
and columns, produces identical results for duplicate rows, never truncates text, returns an empty
result for empty input, and overwrites input columns that share a name with its output columns.
``jobs`` applies the operators to stored tables.

Nothing else in the library depends on this package.
"""
