"""Named jobs over the service's tables.

Every job is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding the tables (``<base>/<table>.parquet``). Jobs that can be
stated in SQL carry a DuckDB query beside them (``*_SQL`` constants) that
computes the same result from the same tables; the tests compare the two.
"""
