"""Named queries over a data directory, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write tables use a scratch directory, unless they accept an ``out_dir`` and one is provided.
Monetary values stay exact until the final step, which casts them to doubles. Each module has a companion
``*_sql`` module with reference queries in plain DuckDB SQL, which give the tests their exact expected results.
"""
