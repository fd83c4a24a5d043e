"""SQL over the current table, registered as ``Dataset``.

The query is standard SQL: double-quoted words are identifiers and
single-quoted words are text.  The parser settings that make Spark read it so
are scoped to parsing and analysis of the one statement; the session's own
settings are restored afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cleanfold.session import double_quoted


def run_sql(df: DataFrame, query: str, name: str = "Dataset") -> DataFrame:
    """Run ``query`` with ``df`` visible as ``name``; returns the lazy result."""
    spark = df.sparkSession
    view = name
    df.createOrReplaceTempView(view)
    with double_quoted(spark):
        out = spark.sql(query)
        out.schema  # analysed under the scoped settings
    return out
