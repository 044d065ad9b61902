"""Built-in jobs that run on a directory of exported tables.

Every job takes a SparkSession and either that directory or a ``Tables`` instance, and returns a
DataFrame. Jobs that write files or tables put them in the ``store`` directory, by default a new one
under ``spark.checkpoint.dir``. ``scoped`` runs any job for selected courses and assignments.

``sql/`` contains DuckDB SQL reference implementations of most jobs, used by the tests.
"""
