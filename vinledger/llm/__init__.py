"""Operators that turn a table of documents into training data for language models.

Documents have a 64-bit `doc_id` and a `text`; some operators also read `lang` or `source`. Unless
documented otherwise:

- null text is treated as an empty string, and text of any length is processed without truncation;
- empty input produces an empty result with the same output schema;
- unused input columns are ignored, even if their names collide with the operator's own columns.
  Reports drop them, and functions that return documents pass them through unchanged.

Where a join key may be skewed, the other side of the join is materialized. Both sides then read
directly from a shuffle, which lets adaptive query execution (AQE) split the hot key across tasks.
"""
