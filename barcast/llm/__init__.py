"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with at least `doc_id bigint` and `text string`, and returns it
with result columns added. A result column overwrites an input column of the same name; all other
columns pass through, regardless of name. Null text is treated as empty, and an empty input returns
an empty result with the usual schema.

`queries` applies each operator to a directory of tables.
"""
