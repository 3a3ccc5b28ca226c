"""Operators that prepare a text corpus for training language models.

They filter, deduplicate, decontaminate, score and tokenize documents. Nothing else in the library
depends on this package. See ``README.md`` in this folder.
"""
