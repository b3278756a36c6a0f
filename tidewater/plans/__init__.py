"""Jobs: one function per query, each taking ``(spark, data_dir)`` and
returning a DataFrame over the stored tables in ``data_dir``."""
