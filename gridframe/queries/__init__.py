"""Built-in queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write to a new directory under ``spark.checkpoint.dir``; call the job directly to set the path.
"""
