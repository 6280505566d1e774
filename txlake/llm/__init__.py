"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface and, at its end, the
job that applies it to the lake's ``documents`` or ``pages`` table.
"""
