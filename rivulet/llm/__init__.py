"""Training-data preparation: deduplication, filtering, search and mixing of text corpora.

Every module holds one operator on DataFrames and a ready-made job that applies
it to a named table of a data folder.
"""
