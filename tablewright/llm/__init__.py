"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns never
affect the result, regardless of name. Null text is treated as empty, and empty input produces empty
output. Each operator documents how it handles null ids and duplicate rows.
"""
