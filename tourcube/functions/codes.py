"""Code lists of the cubes: fallback labels and broad categories.

Each mapping is written once, as a Python dict, and rendered both as a Spark
Column and as SQL text, so the staging views published in the catalog and
the DataFrame jobs use the same expression.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback English labels for accommodation type codes.
ACCOMMODATION_TYPE_LABELS: Mapping[str, str] = {
    "HOTEL_ESTRELLAS_5": "5-star hotel",
    "HOTEL_ESTRELLAS_4": "4-star hotel",
    "HOTEL_ESTRELLAS_S1": "1-3 star hotel",
    "APARTAMENTO_VILLA": "Apartment / villa",
    "VIVIENDA_HABITACION_ALQUILADA_PARTICULAR": "Private rental room",
    "VIVIENDA_GRATUITA": "Free accommodation",
    "_T": "Total",
    "_O": "Other",
}

# Broad category of each accommodation type code; totals and unknown codes have none.
ACCOMMODATION_CATEGORIES: Mapping[str, str] = {
    "HOTEL_ESTRELLAS_5": "Hotel",
    "HOTEL_ESTRELLAS_4": "Hotel",
    "HOTEL_ESTRELLAS_S1": "Hotel",
    "APARTAMENTO_VILLA": "Apartment / villa",
    "VIVIENDA_HABITACION_ALQUILADA_PARTICULAR": "Private rental",
    "VIVIENDA_GRATUITA": "Free accommodation",
    "_O": "Other",
}

# Fallback English labels for age band codes (opaque codes, not numeric ranges).
AGE_GROUP_LABELS: Mapping[str, str] = {
    "Y16T44": "From 16 to 44 years",
    "Y_GE44": "From 44 years and over",
    "_T": "Total",
}


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_sql(code: str, mapping: Mapping[str, str], otherwise: str = "NULL") -> str:
    """``CASE code WHEN k THEN v ... ELSE otherwise END`` with exact matching."""
    arms = " ".join(f"WHEN {sql_string(k)} THEN {sql_string(v)}" for k, v in mapping.items())
    return f"CASE {code} {arms} ELSE {otherwise} END"


def accommodation_label_sql(code: str, label: str) -> str:
    return f"coalesce({label}, {case_sql(code, ACCOMMODATION_TYPE_LABELS, otherwise=code)})"


def accommodation_category_sql(code: str) -> str:
    return case_sql(code, ACCOMMODATION_CATEGORIES)


def age_label_sql(code: str, label: str) -> str:
    return f"coalesce({label}, {case_sql(code, AGE_GROUP_LABELS, otherwise=code)})"


def accommodation_label(code: str = "tipo_alojamiento_code", label: str = "tipo_alojamiento") -> Column:
    """The source label if present, else the code-list label, else the code itself."""
    return F.expr(accommodation_label_sql(code, label))


def accommodation_category(code: str = "tipo_alojamiento_code") -> Column:
    """One of five broad categories; NULL for '_T' and for codes outside the list."""
    return F.expr(accommodation_category_sql(code))


def age_label(code: str = "edad_code", label: str = "edad") -> Column:
    """The source label if present, else the code-list label, else the code itself."""
    return F.expr(age_label_sql(code, label))
