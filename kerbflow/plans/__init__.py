"""Named queries: the public functions in this package's modules that take a data directory.

Each is called as ``query(spark, data_dir)`` and returns a DataFrame; ``data_dir`` contains the four
input tables. Queries that write tables do so in a new directory under ``spark.checkpoint.dir`` and
return the written data.
"""
