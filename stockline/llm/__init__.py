"""Operators that turn a corpus of documents and conversations into training data.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a data folder.
"""
