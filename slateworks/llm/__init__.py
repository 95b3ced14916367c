"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column,
and follows these conventions:

- Every input row is returned with result columns added. Empty input produces empty output.
- Null text is treated as an empty string. Text is never truncated.
- IDs may be null or duplicated. Each row is evaluated on its own text, and identical rows get identical results.
- Other columns pass through unchanged, unless overwritten by a result column of the same name.
"""
