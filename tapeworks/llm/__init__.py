"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. The package's ``README.md`` lists the
operators, and ``jobs`` applies each of them to a directory of tables.

A *documents* table has an integer ``doc_id`` and a string ``text``. Both may contain duplicates or
nulls. Operators that add columns overwrite existing columns of the same name and preserve all
others, regardless of their names. Empty input produces an empty result.
"""
