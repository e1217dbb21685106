"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that run a job or a stream use a new working directory under ``spark.checkpoint.dir``.
Where a result can be expressed in SQL, the matching ``*_sql`` module has a test reference query.
"""
