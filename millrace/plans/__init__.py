"""Named queries and whole jobs.

Every query is a function ``(spark, tables_dir, ...)`` that reads the input
tables of ``tables_dir`` and returns a DataFrame; parameters have the
defaults of the whole jobs. Whole jobs additionally write their outputs
below the shared folder of the session (``spark.checkpoint.dir``) or below an
``out_dir`` given by the caller.
"""
