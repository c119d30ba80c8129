"""Operators that turn a table of documents into training data for a language model.

A document is a row with a ``doc_id`` and a ``text``. Every operator processes texts without
truncation, treats null text as empty and returns an empty result for empty input. Operators that
add columns overwrite existing columns of the same name and leave all others unchanged.
"""
