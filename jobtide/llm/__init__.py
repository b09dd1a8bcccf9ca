"""Preparing text corpora for language-model training.

Every module holds one operator that takes and returns DataFrames;
``queries`` applies them to the stored tables.  No other package imports this one.
"""
