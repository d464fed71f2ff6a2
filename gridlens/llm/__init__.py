"""Preparation of text and vector corpora for training language models.

Each module holds one operation on DataFrames of documents, pages or embeddings.  Nothing
else in the library imports this subpackage.
"""
