"""Ready-to-run queries over a directory of the shop's tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or files
also take ``output_dir``, which defaults to a scratch directory. Queries expressible in plain SQL
are followed by an equivalent DuckDB statement, and the tests compare the two results.
"""
