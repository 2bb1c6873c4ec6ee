"""Bounded samples of tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1 << 40


def hashed_sample(df: DataFrame, by: str, rows: int) -> DataFrame:
    """About ``rows`` rows and never more than twice as many, chosen by the hash of a column.

    Each task keeps its own share, so what reaches the driver doesn't grow with the table. All rows of
    a small table are in the sample.
    """
    count = df.count()
    if count <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(by), F.lit(SHARES)) < F.lit(SHARES * rows // count)).limit(2 * rows)


def sample_of_each(df: DataFrame, group: str, by: str, rows: int) -> DataFrame:
    """About ``rows`` distinct values of ``by`` from each group, chosen by hash; all that a smaller group has.

    Values are counted approximately and once each, so neither a common group nor a value with many copies
    crowds out a rare group.
    """
    sizes = df.groupBy(F.col(group).alias("of")).agg(F.approx_count_distinct(F.xxhash64(by)).alias("values"))
    # Counts are up to a tenth too high now and then; a group near the limit is taken whole.
    share = F.when(F.col("values") <= 1.2 * rows, SHARES).otherwise(F.expr(f"{SHARES * rows} DIV values"))
    chosen = df.join(F.broadcast(sizes), F.col(group) == F.col("of")).where(F.pmod(F.xxhash64(by), F.lit(SHARES)) < share)
    return chosen.select(group, by).distinct()
