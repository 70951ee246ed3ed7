"""Operators that prepare a text corpus for language model training. Nothing else in the library depends on them.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null text is treated as
empty, ids may be null or duplicated, each input row produces one output row, empty input produces empty output, and an
output column overwrites any input column with the same name.
"""
