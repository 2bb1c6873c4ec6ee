"""Approximate answers from mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna summaries) both aggregate partially on each task and merge
small sketches in the shuffle, so a hot group costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(
    df: DataFrame, by: list[str], column: str, out: str, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated number of distinct ``column`` values per group, as a double."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd=relative_sd).cast("double").alias(out))


def quartiles(df: DataFrame, by: list[str], column: str, accuracy: int = 10000) -> DataFrame:
    """Exact row count and estimated 25th, 50th and 75th percentiles of ``column`` per group.

    The rank error of each estimate is at most ``1 / accuracy`` of the group's rows.
    """
    summary = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return summary.select(
        *by,
        "rows",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )
