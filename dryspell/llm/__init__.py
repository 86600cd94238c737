"""Operators that turn a text corpus into training data for language models.

Documents have `doc_id` and `text` columns. Operators that return documents pass all other columns through,
regardless of name, except that a column added by the operator overwrites an input column with the same name.
"""
