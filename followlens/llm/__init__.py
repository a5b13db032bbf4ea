"""Operators for preparing text and vectors as training data: tokenising,
secret scans, global shuffles, web archives, quality and toxicity scores,
removal of copies, and exact vector search.

Every operator takes DataFrames and column names and returns a DataFrame.
:mod:`followlens.llm.queries` applies each one to a folder of tables.
"""
