"""Prepare text corpora for language-model training: extract, filter, deduplicate, encode, pack.

Documents are rows with a bigint `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are processed whole. A task holds a few megabytes of text at a time, or one longer text.
- Each row is a separate document, even if the row is a duplicate or its id is null or not unique.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that add columns overwrite existing columns with
  the same names and pass the rest through.
"""
