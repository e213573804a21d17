"""Preparing text corpora for language-model training: search, deduplication, labelling, tokens, archives.

Every module holds one operation with its own general interface, and one function of
``(spark, tables_dir)`` that applies it to a whole stored table.
"""
