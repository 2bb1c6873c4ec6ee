"""Column expressions used by cleaning and staging.

All of them are built-in Spark expressions, safe under ANSI mode on or off,
so they stay inside whole-stage code generation.
"""

from tourcube.functions.codes import (
    ACCOMMODATION_CATEGORIES,
    ACCOMMODATION_TYPE_LABELS,
    AGE_GROUP_LABELS,
    accommodation_category,
    accommodation_category_sql,
    accommodation_label,
    accommodation_label_sql,
    age_label,
    age_label_sql,
)
from tourcube.functions.measures import lenient_long
from tourcube.functions.periods import (
    is_valid_period,
    period_date,
    period_quarter,
    period_year,
    year_from_date,
)

__all__ = [
    "ACCOMMODATION_CATEGORIES",
    "ACCOMMODATION_TYPE_LABELS",
    "AGE_GROUP_LABELS",
    "accommodation_category",
    "accommodation_category_sql",
    "accommodation_label",
    "accommodation_label_sql",
    "age_label",
    "age_label_sql",
    "is_valid_period",
    "lenient_long",
    "period_date",
    "period_quarter",
    "period_year",
    "year_from_date",
]
