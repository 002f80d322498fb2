"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and a thin job
`(spark, source_dir) -> DataFrame` that applies it to the stored `documents` table. Nothing
else in the package imports this one.
"""
