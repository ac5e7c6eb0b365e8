"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and the named job that
applies it to a folder of tables. Nothing outside this subpackage imports it.
"""
