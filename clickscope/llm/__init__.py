"""Operators that prepare text and vectors as training data for language models.

Each module holds one operator with a general interface and, below it, the
ready-made query that applies it to a whole table and digests its output.
"""
