"""Preparation of text corpora for training language models.

Operators for sharding, scoring, counting, deduplicating, decontaminating,
mixing and encoding documents. Each module holds one operator with its own
general interface and a job of ``(spark, data_dir)`` that applies it to the
``documents`` (or ``embeddings``) table of a data folder.
"""
