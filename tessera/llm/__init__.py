"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents (or pages); ``queries`` applies them
to the ``documents``, ``pages`` and ``labels`` tables. Nothing outside this subpackage imports it.
"""
