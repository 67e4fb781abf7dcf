"""Preparing text corpora for language-model training: filtering, deduplicating, mixing, packing and searching.

Each module holds one operation on Spark DataFrames. `queries` applies each
of them, with its production parameters, to the tables of a folder.
"""
