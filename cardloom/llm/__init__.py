"""Operators that prepare a text corpus for training a language model.

Documents are rows with a ``doc_id`` and a ``text``. Other columns never affect a result, regardless
of their names, and operators that return documents pass them through unchanged. Nothing outside
this package depends on it.
"""
