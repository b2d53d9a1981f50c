"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with a string column `text`, and processes texts without truncation.

* Per-document operators (language, toxicity, secrets, token counts, byte-pair encoding)
  return every input row with their own columns added. An input column of the same name is replaced.
* Cross-document operators (exact and near duplicates, repeated passages, benchmark contamination, personal
  data) also require an integer `doc_id`, and read no other column. Rows with a null `doc_id` cannot be
  identified in the output and are dropped. Rows that share a `doc_id` are treated as duplicates.

Null text is treated as an empty string, and empty input produces empty output. See each operator's docstring
for details. `queries` applies the operators to a directory of tables.
"""
