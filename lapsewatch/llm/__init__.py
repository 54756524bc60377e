"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with ``doc_id`` and ``text`` columns. Operators that evaluate a
document on its text alone add columns to every input row: other columns pass through, and any that
shares a name with an output column is overwritten. Duplicate rows then get identical results. All
operators process texts without truncation and return no rows for empty input. Nothing else in the
library depends on this package.
"""
