"""Operators that prepare large text corpora for language-model training.

Each module holds one operator (or a helper that several share).  Operators take DataFrames
and return narrow tables keyed by document id, so input columns of any name never clash with
what an operator adds.  ``logferry.llm.jobs`` applies them to a folder of input tables.
"""
