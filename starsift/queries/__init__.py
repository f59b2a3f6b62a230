"""Built-in queries over a snapshot directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries never modify the snapshot: jobs that write output run in a new directory under
`spark.checkpoint.dir`. Where a query has a DuckDB SQL equivalent, it is defined next to the query
as `<NAME>_SQL`, and the tests check that both return the same result.
"""
