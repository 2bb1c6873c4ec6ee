"""Period codes: ``YYYY-Qn`` for a quarter, ``YYYY`` for the annual figure.

The year is the text before the first ``-Q`` and the quarter the text after
it, each read as a decimal integer. A quarter is dated to the first day of its
first month; annual codes and quarters outside 1 to 4 get no date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_SEPARATOR = "-Q"

# Optional sign and ASCII digits: what "a decimal integer" means for a period part.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A year from 1 to 9999 and a quarter from 1 to 4, as such integers; what follows a second -Q says nothing.
_DATED_PERIOD = r"^\+?0*[1-9][0-9]{0,3}-Q\+?0*[1-4](-Q(?s:.*))?\z"
# Four ASCII digits, optionally followed by -Q and a quarter number 1 to 4.
_VALID_PERIOD = r"^[0-9]{4}(-Q[1-4])?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer_part(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def period_year(code: str | Column = "time_period_code") -> Column:
    """Year of a period code as a 32-bit integer; NULL when it does not parse."""
    return _integer_part(F.get(F.split(_col(code), QUARTER_SEPARATOR), 0))


def period_quarter(code: str | Column = "time_period_code") -> Column:
    """Quarter number after the first ``-Q``, with no range check; NULL for annual codes."""
    return _integer_part(F.get(F.split(_col(code), QUARTER_SEPARATOR), 1))


def period_date(code: str | Column = "time_period_code") -> Column:
    """First day of the quarter; NULL unless the year is 1 to 9999 and the quarter 1 to 4.

    The code is matched once and then cut without patterns, as this runs on every row of most jobs.
    """
    code = _col(code)
    year = F.substring_index(code, QUARTER_SEPARATOR, 1).try_cast("int")
    quarter = F.substring_index(F.substring_index(code, QUARTER_SEPARATOR, 2), QUARTER_SEPARATOR, -1).try_cast("int")
    return F.when(code.rlike(_DATED_PERIOD), F.make_date(year, quarter * 3 - 2, F.lit(1)))


def year_from_date(date: str | Column = "period_date") -> Column:
    """Calendar year of a date as a 64-bit integer, so annual rows get a NULL year."""
    return F.year(_col(date)).cast("bigint")


def is_valid_period(code: str | Column = "time_period_code") -> Column:
    """True for ``YYYY`` and ``YYYY-Q1`` to ``YYYY-Q4``; false for anything else, NULL included."""
    return F.coalesce(_col(code).rlike(_VALID_PERIOD), F.lit(False))
