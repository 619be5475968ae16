"""Predefined queries: each takes ``(spark, data_dir)`` and runs on the raw tables in that directory.

They use the default `geopanel.Study`. Queries that write data use a new workspace under
``spark.checkpoint.dir``, so no call depends on an earlier one. To use other parameters or keep a
workspace, call the underlying functions in `geopanel.plans` and `geopanel.jobs` directly.
"""
