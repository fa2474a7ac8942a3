"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- A corpus is a DataFrame with the columns ``doc_id`` and ``text``. Reporting operators ignore
  all other columns, regardless of name; filtering operators preserve them.
- Null text is treated as empty. Texts are never truncated, regardless of length.
- Ids may be null or duplicated. Null ids sort first, and rows with the same id but different
  texts are distinct documents. Each operator documents how it handles duplicate rows.
- Empty input produces an empty result with the usual schema.
"""
