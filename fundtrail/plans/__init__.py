"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries run the operators and jobs on the input tables using the defaults in `plans.settings`. Queries that write
files use a new directory under `spark.checkpoint.dir`; to keep the files, call the job with your own directory.
`sql/` contains equivalent DuckDB SQL for most queries, and the tests compare the two implementations.
"""
