"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
its docstring says otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, so duplicate rows produce duplicate results. Rows that
  share a `doc_id` but differ in text are different documents.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored, regardless of their names. Functions that filter or rewrite documents
  pass them through unchanged.

Operators that run NumPy in their tasks compare words and word sequences by 64-bit hashes,
unless they are documented as comparing bytes.

Nothing else in the library depends on this package.
"""
