"""Select rows within groups. ``lowest`` and ``top_n_per_key`` reduce groups before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def lowest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key with the lexicographic minimum of the ``order_by`` columns.

    Nulls sort last in the columns named in ``nullable``.
    """
    sort_fields = []
    for name in order_by:
        if name in nullable:
            sort_fields.append(F.col(name).isNull().alias(f"no_{name}"))
        sort_fields.append(F.col(name))
    min_rows = df.groupBy(*keys).agg(F.min(F.struct(*sort_fields)).alias("lowest"))
    return min_rows.select(
        *keys, *(F.col("lowest")[name].alias(name) for name in order_by)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_value(df: DataFrame, column: str, window: WindowSpec) -> DataFrame:
    """Keep the first row for each value of ``column``, which must be the window's first sort key."""
    is_duplicate = F.lag(column).over(window).eqNullSafe(F.col(column))
    return (
        df.withColumn("repeated", is_duplicate)
        .filter(~F.col("repeated"))
        .drop("repeated")
    )
