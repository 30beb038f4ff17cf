"""Operators that turn a large text corpus into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents are rows of a DataFrame with a ``text`` column and, where order or identity matters, an integer ``doc_id``.
- Functions named ``with_...`` preserve all input rows, including duplicates, and all input columns. Added columns
  overwrite existing columns with the same name; no other column names are reserved.
- Null text is treated as an empty string, long texts are never truncated, and an empty input produces an empty
  result with the usual schema.
"""
