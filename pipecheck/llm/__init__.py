"""Operators that prepare text, vectors and conversations for training language models.

Every operator is a function over DataFrames that keeps its own general interface; ``jobs``
applies them to the tables of a data folder. Nothing else in the library imports this package.
"""
