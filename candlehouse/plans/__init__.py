"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables listed in ``candlehouse.sources.inputs``. Queries that write
data use a new warehouse under the session's checkpoint directory. The ``*_sql`` modules provide
independent reference implementations in DuckDB SQL, and the tests compare the results.
"""
