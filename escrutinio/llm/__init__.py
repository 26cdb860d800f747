"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer `doc_id` and a `text` column; pages have `url` and `html`.
Operators preserve all input rows and columns and add their own columns, replacing any input column
of the same name. `jobs` applies each operator to a directory of tables.

Nothing outside this subpackage depends on it.
"""
