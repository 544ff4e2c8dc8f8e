"""Operators that prepare a text corpus for training language models.

Operators read the `doc_id` and `text` columns. Per-document operators add columns to their input,
overwrite columns with the same name, and give duplicate rows the same result. The others return a
new table and ignore extra input columns. Nothing else in the library depends on this package.
"""
