"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null text is treated as
empty, text is never truncated, and empty input produces an empty result. Extra columns are either ignored or passed
through, and an output column overwrites any input column with the same name.
"""
