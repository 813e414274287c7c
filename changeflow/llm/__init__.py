"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they preserve all rows and all other columns, and overwrite any column that
has the same name as an output column. Nothing else in the library depends on this package.
"""
