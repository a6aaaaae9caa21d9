"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a string
``text``, and handles edge cases the same way:

- Null text is treated as empty, and long texts are never truncated.
- Reports have one row per input row. Null ids and duplicate rows are preserved.
- Extra columns are ignored by reports and passed through by filters, whatever their names.
- Empty input produces an empty result with the usual schema.
"""
