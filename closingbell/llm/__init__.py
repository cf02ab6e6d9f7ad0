"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents with at least the
columns doc_id and text; `queries` runs them over the tables of a folder.
"""
