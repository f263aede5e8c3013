"""Operators that turn a large table of documents into training data for a language model.

Documents have a bigint `doc_id` column and a `text` column. There are two kinds of operator:

- Row operators add columns and preserve every row, including duplicates. A new column overwrites
  an existing one of the same name; all other columns pass through.
- Corpus operators return their own columns keyed by `doc_id`. Rows with a null ID are ignored.
  Rows that share an ID are deduplicated by keeping the one whose text sorts last, unless the
  operator aggregates them.

Texts are never truncated, even when fitting a classifier. Unless an operator documents otherwise,
a null text is treated as an empty string.
"""
