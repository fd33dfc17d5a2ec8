"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. All of them
follow these conventions, and each documents any additional edge cases:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Texts are never
  truncated. Offsets are zero-based, counted in code points, and end-exclusive.
- ``doc_id`` may be null or duplicated. Where order matters, ids sort ascending with nulls last,
  and ties are broken by a hash of the text.
- Other columns, null or not, are passed through when the result has one row per document. An input
  column with the same name as a result column is overwritten.
- Empty input produces empty output.

Nothing else in the library depends on this package.
"""
