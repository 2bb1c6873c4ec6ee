"""Lenient reading of measure text as a 64-bit integer.

Statistical extracts carry the figure as text: padded, with fractions, or as
suppression marks such as ``..``. The lenient reading keeps the integer part
of a plain decimal number and turns everything else into NULL, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces, an optional sign, then digits with an optional fraction, or a lone
# '.' with optional digits, then spaces.
_DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*) *\z"


def lenient_long(text: str | Column = "obs_value") -> Column:
    """Integer part of a decimal number written as text, truncated toward zero.

    ``'12.7'`` and ``' 12 '`` give 12, ``'-12.7'`` gives -12, ``'.5'`` and
    ``'.'`` give 0. Thousands separators, exponents, non-ASCII digits, other
    text and values outside the signed 64-bit range give NULL.
    """
    value = F.col(text) if isinstance(text, str) else text
    whole = F.substring_index(F.trim(value), ".", 1)
    number = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    return F.when(value.rlike(_DECIMAL_TEXT), number)
