"""Prepare language model training data from a document corpus.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, they treat null text as empty, return one output row per input row, and ignore other
columns regardless of name. Filtering functions drop rows instead and preserve all input columns.
"""
