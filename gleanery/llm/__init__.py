"""Prepare a text corpus for training: filter, deduplicate, decontaminate, sanitize and mix it.

Every operator takes DataFrames with an integer ``doc_id`` and a ``text`` column. There are two kinds:

* **Annotation** operators add columns and return every input row, including duplicates and rows
  with a null ID. An input column with the same name as an added column is overwritten.
* **Comparison** operators return one row per ``doc_id`` with only their own output columns.
  Rows with a null ID are dropped. Rows that share an ID are deduplicated into one document by
  taking the minimum of their values.

Null text is treated as empty, empty input produces an empty result with the full schema, and long
texts are never truncated. Nothing else in the library depends on this subpackage.
"""
