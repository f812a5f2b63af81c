"""Operators that turn a raw text corpus into training data for language models.

They read ``doc_id`` and ``text``; some also read ``lang`` and ``source``. Unless noted otherwise:

- null text is treated as an empty string, and text is never truncated;
- reporting operators return ``doc_id`` plus their own output columns, with one row per input row,
  even for null ids or duplicate rows;
- operators that filter or transform documents return exactly the input columns;
- extra input columns never affect the result, regardless of their names;
- empty input produces empty output.
"""
