"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a function of
``(spark, base_dir)`` that applies it to the ``documents`` table below ``base_dir``.
"""
