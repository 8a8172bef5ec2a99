"""Operators that turn a table of documents into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Both are nullable, and IDs need not
be unique. Unless documented otherwise, an operator preserves all input rows and columns and adds
its output columns, overwriting any existing columns with the same name.
"""
