"""Row filters of the cleaning, staging and mart layers and the dashboard selectors.

Each layer drops different rows: empty measure text goes in cleaning,
unparsable measures in staging, subtotal and annual rows before summing.
All filters are plain predicates, so Catalyst pushes them toward the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_CODE = "_T"


def drop_empty_obs(df: DataFrame, measure: str = "obs_value") -> DataFrame:
    """Keep rows whose measure text is neither NULL nor empty; nothing is trimmed."""
    return df.where(F.col(measure) != "")


def drop_null_measure(df: DataFrame, measure: str = "obs_value") -> DataFrame:
    """Keep rows whose measure parsed to a number."""
    return df.where(F.col(measure).isNotNull())


def not_total(code: str) -> Column:
    """True for detail codes; false for '_T' and, as the test is not null-safe, for NULL."""
    return F.coalesce(F.col(code) != TOTAL_CODE, F.lit(False))


def exclude_totals(df: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Drop pre-computed subtotal rows ('_T') and NULL codes on the listed code columns."""
    predicate = F.lit(True)
    for code in codes:
        predicate = predicate & not_total(code)
    return df.where(predicate)


def exclude_annual(df: DataFrame, date: str = "period_date") -> DataFrame:
    """Keep quarterly observations: annual and malformed periods have no date."""
    return df.where(F.col(date).isNotNull())


def selector_filter(df: DataFrame, selectors: Mapping[str, Iterable | None]) -> DataFrame:
    """Apply optional dashboard selectors: column -> set of values, or None for unset.

    An unset selector keeps every row, NULLs included; a set one keeps rows
    whose value is in the set, compared exactly. NULL never matches.
    """
    predicate = F.lit(True)
    for column, values in selectors.items():
        if values is None:
            continue
        predicate = predicate & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return df.where(predicate)


def period_range_filter(
    df: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    date: str = "period_date",
) -> DataFrame:
    """Inclusive date range on the partition column, so stored partitions outside it are skipped."""
    start_lit = F.lit(dt.date.fromisoformat(start) if isinstance(start, str) else start)
    end_lit = F.lit(dt.date.fromisoformat(end) if isinstance(end, str) else end)
    return df.where(F.col(date).between(start_lit, end_lit))
