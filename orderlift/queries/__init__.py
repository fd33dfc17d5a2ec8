"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

They run the plans and jobs against the standard tables and the January offer. Queries that write
output use a new directory under ``spark.checkpoint.dir``; call the job directly to choose the path.
The ``sql`` package holds DuckDB reference implementations of most queries, used by the tests.
"""
