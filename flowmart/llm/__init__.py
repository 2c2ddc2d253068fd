"""Operators that turn raw text collections into language-model training data.

Each module holds one operator with its own general interface; ``jobs`` applies
them to a folder of Parquet tables.  Nothing else in the library imports this
subpackage.
"""
