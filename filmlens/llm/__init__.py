"""Operators that prepare a text corpus for training a language model.

Each module holds one operator on DataFrames and the job that applies it to
a tables folder.  Nothing else in the library imports this subpackage.
"""
