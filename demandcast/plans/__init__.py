"""Predefined plans: each public function takes ``(spark, source)`` and returns a DataFrame.

``source`` is a directory of Parquet tables or a :class:`~demandcast.JdbcSource`. Plans that write output take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The companion ``*_sql``
modules hold independent DuckDB SQL reference implementations that the tests compare results against.
"""
