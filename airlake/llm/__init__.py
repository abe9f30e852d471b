"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents, pages or chat
turns; ``queries`` applies them to the raw tables of one folder. Nothing else
in the library imports this package.
"""
