"""Preparing text for language models: cleaning, deduplication, decontamination,
token counts, chat formatting, packing, archives and scoring.

Every operator is a function from DataFrames to a DataFrame. Input columns are
named by arguments, and columns that an operator does not need never clash
with its own: it returns either its own columns with the key, or the input
rows inside one struct column.
"""
