"""Operators that turn a document corpus into language-model training data.

Each module holds one operator with its general interface; ``jobs`` applies them to
the tables of a data folder. Nothing else in the library depends on this package.
"""
