"""Text corpus preparation for language model training: filtering, deduplication and packing.

Documents are rows with a ``doc_id`` (a 64-bit integer) and a ``text``. Nothing else in the library
depends on this package.
"""
