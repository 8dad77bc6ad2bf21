"""Job entry points. Each takes a SparkSession and an input directory, and returns its result.

Jobs that write output also take ``output_dir``, a :class:`~shelfwise.sources.store.Store` in
which each run overwrites the previous one. If it is omitted, the job writes to a new directory
under ``spark.checkpoint.dir``.

Where possible, a job module has a companion ``<module>_sql`` with reference queries in plain
DuckDB SQL. The tests compare the jobs' results against these queries.
"""
