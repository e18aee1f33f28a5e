"""Whole jobs over a folder of tables. Each public job takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet table per name (``<root>/<name>.parquet``). Jobs that write
put their output in a fresh folder under the session's ``spark.checkpoint.dir``.
"""
