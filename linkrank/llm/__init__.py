"""Operators that prepare text collections for training language models.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a folder. Nothing outside this package imports it.
"""
