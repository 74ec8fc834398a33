"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators read a ``text`` column and, when comparing documents, an integer ``doc_id``. Null text is treated as
empty. Output columns overwrite input columns of the same name, and all other columns are preserved.
"""
