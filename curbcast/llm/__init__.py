"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text` columns. Unless documented otherwise, null text is treated as empty,
duplicate rows each produce their own result, empty input produces empty output, and added columns overwrite input
columns of the same name. Nothing else in the library depends on this package.
"""
