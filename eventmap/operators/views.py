"""Named views for user SQL, and ordered previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sql_over_view(df: DataFrame, sql: str, view: str = "raw_data") -> DataFrame:
    """Register ``df`` as a temporary view and run user-edited SQL over it.

    Used before conversion (over the positional text table) or after
    loading a store (over the features).
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None,
            number: str | None = None) -> DataFrame:
    """The first n rows; deterministic when ``order_by`` names a total order.

    Spark plans ``orderBy(...).limit(n)`` as a top-n per partition and one
    small merge.  ``number`` adds the 1-based position as a column.
    """
    if not order_by:
        return df.limit(n)
    top = df.orderBy(*order_by).limit(n)
    if number:
        return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias(number), "*")
    return top
