"""Operators that turn raw documents into training data for language models.

A documents table has `doc_id` (an integer) and `text`, and where an operator says so, `lang` or `source`. Unless it
says otherwise, an operator returns every input row with all its columns, followed by its results. An input column that
has the name of a result is replaced by it; no other name is reserved. An empty table gives an empty result.
"""
