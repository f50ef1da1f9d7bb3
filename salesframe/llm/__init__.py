"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
``documents`` and ``embeddings`` tables of a folder.
"""
