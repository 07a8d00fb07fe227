"""Running SQL text against a DataFrame registered under a name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_sql(df: DataFrame, sql: str, name: str = "transactions") -> DataFrame:
    """Register ``df`` as temporary view ``name`` (replacing any earlier one) and run ``sql``.

    Catalyst plans the SQL like the DataFrame operators, so filters and column
    pruning still reach the scan under the view.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
