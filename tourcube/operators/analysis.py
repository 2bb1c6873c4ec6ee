"""Dashboard analysis over the marts: totals, shares, changes and rankings.

Every operator first aggregates to its output grain (partial and final hash
aggregation), then applies a window over that small result. Window
partitions therefore hold one row per category, year or quarter of a
segment, never raw or mart rows, however skewed the data is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.when(whole != 0, F.lit(100.0) * part / whole)


def sum_by(df: DataFrame, by: Sequence[str | Column], value: str = "total_tourists", out: str = "total_tourists") -> DataFrame:
    return df.groupBy(*by).agg(F.sum(value).alias(out))


def share_within(
    df: DataFrame,
    by: Sequence[str],
    within: Sequence[str] = (),
    value: str = "total_tourists",
    out: str = "total_tourists",
    share: str = "share_pct",
) -> DataFrame:
    """Sum ``value`` by ``by`` and give each group's percentage of its ``within`` total.

    ``within`` is a subset of ``by``; empty means the grand total over all
    groups, in which case the window sees only the (bounded) grouped rows.
    """
    grouped = sum_by(df, by, value, out)
    denominator = F.sum(out).over(Window.partitionBy(*within))
    return grouped.withColumn(share, percent(F.col(out), denominator))


def change_from_earlier(
    df: DataFrame,
    segment: Sequence[str],
    order: str,
    value: str = "total_tourists",
    distance: int = 1,
) -> DataFrame:
    """Add ``prev_tourists`` (the segment's value ``distance`` steps earlier on ``order``),
    ``change`` and ``change_pct``. Gaps are not bridged: a missing step gives NULL.

    ``df`` must hold one row per segment and order value.
    """
    window = Window.partitionBy(*segment).orderBy(order).rangeBetween(-distance, -distance)
    prev = F.sum(value).over(window)
    return (
        df.withColumn("prev_tourists", prev)
        .withColumn("change", F.col(value) - F.col("prev_tourists"))
        .withColumn("change_pct", percent(F.col("change"), F.col("prev_tourists")))
    )


def quarter_index(date: str = "period_date") -> Column:
    """Consecutive number of a calendar quarter, so quarters can be ranged over."""
    return F.year(date) * 4 + F.quarter(date) - 1


def trailing_total(
    df: DataFrame,
    segment: Sequence[str],
    date: str = "period_date",
    value: str = "quarter_total",
    quarters: int = 4,
) -> DataFrame:
    """Add the sum over the latest ``quarters`` calendar quarters and how many of them have rows."""
    window = Window.partitionBy(*segment).orderBy(quarter_index(date)).rangeBetween(-(quarters - 1), 0)
    return df.withColumn("trailing_total", F.sum(value).over(window)).withColumn(
        "quarters_present", F.count(F.lit(1)).over(window).cast("int")
    )


def top_n(df: DataFrame, within: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1 to ``n`` within each group by ``order``; ties broken by the order given."""
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(*within).orderBy(*order)))
    return ranked.where(F.col(rank) <= n)


def conditional_sum(value: str, condition: Column) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; 0 when there are none."""
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("bigint")
