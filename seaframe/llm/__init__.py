"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface, and the thin job that applies it to a whole
table of a folder. Python runs inside tasks over Arrow batches; Spark partitions and shuffles the work.
"""
