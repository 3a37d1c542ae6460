"""Text corpus preparation for language-model training: cleaning, deduplication, mixing and output.

Document operators accept any table with ``doc_id`` and ``text``. They select only the columns they need,
so extra columns cannot cause name collisions. Nothing else in the library imports this package.
"""
