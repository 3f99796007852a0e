"""Text corpus preparation for language-model training: filtering, deduplication, mixing and encoding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They read only the columns they specify,
so additional columns can have any name. Nothing else in the library depends on this package.
"""
