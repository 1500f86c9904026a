"""Operators that prepare a text corpus for training language models.

A *document* is a row with a ``doc_id`` and a ``text``. A *word* is a run of characters other
than ASCII whitespace. *Token ids* are packed into one binary value per row, four little-endian
bytes per id.

Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result.
- Unused columns never affect an operator, regardless of their names. Operators that return their
  input rows pass these columns through, overwriting any that share a name with a result column.
- Where documents are ordered, the sort key is ``doc_id`` (nulls last), then a hash of the text.

Nothing else in the library imports this package.
"""
