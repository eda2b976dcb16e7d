"""Preparation of text for language-model training: filters, duplicates, mixing, tokens.

Each operator takes and returns Spark DataFrames. Operators on documents read only the
columns that they name (`doc_id`, `text`, ...) and ignore others, so extra columns with any
name do no harm. `queries` has ready-made jobs over stored tables.
"""
