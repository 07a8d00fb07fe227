"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface, and a job taking
``(spark, tables_dir)`` that applies it to the whole ``documents`` or
``embeddings`` table. Nothing outside this package imports it.
"""
