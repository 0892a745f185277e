"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` has
a thin query per operator over the tables of a folder.
"""
