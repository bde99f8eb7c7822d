"""SQL over named DataFrames, with names scoped to one query.

``spark.sql(query, **tables)`` binds each DataFrame to a name for that query only and leaves no
view behind. In the query the names are written in braces, ``SELECT * FROM {transformers}``; a
literal brace (for example in a regular expression) must be doubled. Double-quoted tokens are
string literals in Spark SQL; quote identifiers with backticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, query: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL with ``tables`` bound to their keyword names for this query only.

    ``args`` fills named parameter markers (``:name``) with literal values, so values are never
    spliced into the query text.
    """
    return spark.sql(query, args=args, **tables)
