"""Text corpus preparation for language-model training: scanning, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Its operators select only the columns they need,
so other input columns never collide with intermediate ones. ``queries`` applies each operator to the
tables in a data directory.
"""
