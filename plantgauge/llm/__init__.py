"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns, and share these rules:

- Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD.
- ``doc_id`` may be duplicated or null. Each operator documents how it handles duplicate rows and null ids.
- Other columns may have any name. Operators that return the input columns pass them through
  unchanged, except that an output column replaces an input column of the same name.
- Texts are always read in full. Tasks process batches of a few megabytes; a longer text gets its
  own batch, so memory usage scales with the longest text rather than the corpus size.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor reruns only its own tasks.

Executors need this package on their Python path. Nothing else in the library depends on it.
"""
