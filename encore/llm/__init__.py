"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a plain function from DataFrames to a
DataFrame, and a function ``(spark, source_dir)`` that applies it to the whole
``documents``, ``pages`` or ``conversations`` table of a folder.
"""
