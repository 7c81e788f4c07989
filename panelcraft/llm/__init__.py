"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, web pages or
vectors; ``runs`` applies each to a whole stored table.  Nothing else in the
library imports this package.
"""
