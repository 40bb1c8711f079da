"""Jobs over a folder of delivered tables.

Each job takes ``(spark, tables_dir, ...)`` with keyword parameters that
default to the usual settings, and returns a DataFrame.  Jobs that write
(stage tables, text files, published tables) take an ``output_root`` and
otherwise use a fresh folder under ``spark.checkpoint.dir``.
"""
