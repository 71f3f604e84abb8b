"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions plus the
job that applies it to the landed tables.  ``scratch`` and ``textbytes`` hold
what several of them share.
"""
