"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface plus the thin job
``job(spark, data_dir)`` that applies it to a whole table and returns its report.
"""
