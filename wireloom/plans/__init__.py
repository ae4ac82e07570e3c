"""Predefined queries over a dataset, each a function of ``(spark, data_dir)``.

See ``wireloom.sources.datasets`` for the dataset layout. Queries that run a job write its tables to
a new workspace under ``spark.checkpoint.dir``. Queries that can be expressed in SQL have a
reference statement in ``sql/``, which the tests compare their results against.
"""
