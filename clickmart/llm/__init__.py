"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Operators that add columns preserve all rows and all other
columns; an existing column with the same name as an output column is overwritten.
"""
