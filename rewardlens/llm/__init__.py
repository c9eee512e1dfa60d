"""Operators for preparing language-model training data from document tables.

Every operator takes DataFrames whose named columns it selects first, so further columns of any
name never clash. A NULL text counts as an empty text, and an empty table gives an empty result.
"""
