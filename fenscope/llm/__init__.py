"""Operators that prepare a text corpus for training language models.

They take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``. Other columns
pass through, except that a result column replaces an input column of the same name.
"""
