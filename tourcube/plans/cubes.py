"""The three tourism cubes and what each layer keeps of them.

One small immutable spec per cube replaces three copies of the same job:
the cleaning job, the raw-table layout and the staging model are all driven
by the spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from tourcube.functions.codes import accommodation_category_sql, accommodation_label_sql, age_label_sql
from tourcube.operators.filters import TOTAL_CODE
from tourcube.sources.warehouse import Layout


@dataclass(frozen=True)
class StagingModel:
    """A staging model: a projection under English names and a row filter, as SQL text.

    The same text serves the DataFrame jobs (``selectExpr``/``where``) and the
    view published in the catalog, so both always agree.
    """

    name: str
    columns: tuple[tuple[str, str], ...]  # (SQL expression over cleaned columns, output name)
    predicates: tuple[str, ...]

    @property
    def output_columns(self) -> list[str]:
        return [name for _, name in self.columns]

    def select_list(self) -> list[str]:
        return [expr if expr == name else f"{expr} AS {name}" for expr, name in self.columns]

    def where_clause(self) -> str:
        return " AND ".join(f"({p})" for p in self.predicates) or "TRUE"

    def sql(self, relation: str) -> str:
        return f"SELECT {', '.join(self.select_list())} FROM {relation} WHERE {self.where_clause()}"


@dataclass(frozen=True)
class Cube:
    """One extract: its name, own dimensions and the clustering of its raw table."""

    name: str
    own_dimensions: tuple[str, ...]
    cluster_fields: tuple[str, ...]
    staging: StagingModel
    shared_dimensions: tuple[str, ...] = ("territorio", "pais_residencia", "medidas")
    partition_field: str = "period_date"
    partition_unit: str = "month"
    lake_partition: str = "year"
    measure: str = "obs_value"
    period: str = "time_period_code"

    @property
    def dimensions(self) -> tuple[str, ...]:
        first, second, *rest = self.shared_dimensions
        return (first, second, *self.own_dimensions, *rest)

    @property
    def layout(self) -> Layout:
        """Layout of the cube's raw table."""
        return Layout(self.partition_field, self.partition_unit, self.cluster_fields)

    @property
    def cleaned_columns(self) -> list[str]:
        names = []
        for dim in self.dimensions:
            if dim == "territorio":
                names += ["territorio_code", "territorio", self.period]
            else:
                names += [f"{dim}_code", dim]
        return names + [self.measure, "year", "quarter", "period_date"]


_PLACE = (
    ("territorio_code", "territory_code"),
    ("territorio", "territory_name"),
    ("pais_residencia_code", "country_code"),
    ("pais_residencia", "country_name"),
)
_TIME_AND_COUNT = (
    ("time_period_code", "time_period_code"),
    ("CAST(period_date AS DATE)", "period_date"),
    ("CAST(year(period_date) AS BIGINT)", "year"),
    ("CAST(quarter AS BIGINT)", "quarter"),
    ("CAST(obs_value AS BIGINT)", "tourists"),
)
_MEASURE_PRESENT = "obs_value IS NOT NULL"


def _detail(code: str) -> str:
    return f"{code} != '{TOTAL_CODE}'"


STG_ACCOMMODATIONS = StagingModel(
    name="stg_accommodations",
    columns=_PLACE
    + (
        ("tipo_alojamiento_code", "accommodation_type_code"),
        (accommodation_label_sql("tipo_alojamiento_code", "tipo_alojamiento"), "accommodation_type"),
        (accommodation_category_sql("tipo_alojamiento_code"), "accommodation_category"),
    )
    + _TIME_AND_COUNT,
    predicates=(_MEASURE_PRESENT,),
)

STG_AGE_SEX = StagingModel(
    name="stg_age_sex",
    columns=_PLACE
    + (
        ("sexo_code", "sex_code"),
        ("sexo", "sex"),
        ("edad_code", "age_group_code"),
        (age_label_sql("edad_code", "edad"), "age_group"),
    )
    + _TIME_AND_COUNT,
    predicates=(_MEASURE_PRESENT, _detail("sexo_code"), _detail("edad_code")),
)

STG_REVENUE = StagingModel(
    name="stg_revenue",
    columns=_PLACE
    + (
        ("nivel_ingresos_code", "income_level_code"),
        ("nivel_ingresos", "income_level"),
    )
    + _TIME_AND_COUNT,
    predicates=(_MEASURE_PRESENT,),
)

ACCOMMODATIONS = Cube(
    name="tourist_accommodations",
    own_dimensions=("tipo_alojamiento",),
    cluster_fields=("territorio_code", "tipo_alojamiento_code", "pais_residencia_code"),
    staging=STG_ACCOMMODATIONS,
)

AGE_SEX = Cube(
    name="tourist_age_sex",
    own_dimensions=("sexo", "edad"),
    cluster_fields=("territorio_code", "pais_residencia_code", "sexo_code", "edad_code"),
    staging=STG_AGE_SEX,
)

REVENUE = Cube(
    name="tourist_revenue",
    own_dimensions=("nivel_ingresos",),
    cluster_fields=("territorio_code", "pais_residencia_code", "nivel_ingresos_code"),
    staging=STG_REVENUE,
)

CUBES: tuple[Cube, ...] = (ACCOMMODATIONS, AGE_SEX, REVENUE)
CUBES_BY_NAME = {cube.name: cube for cube in CUBES}


@dataclass(frozen=True)
class Mart:
    """An aggregate table over a staging model, without subtotals or annual rows."""

    name: str
    cube: Cube
    extra_keys: tuple[str, ...]
    excluded_totals: tuple[str, ...]
    cluster_fields: tuple[str, ...]
    leading_keys: tuple[str, ...] = field(
        default=(
            "period_date",
            "year",
            "quarter",
            "territory_code",
            "territory_name",
            "country_code",
            "country_name",
        )
    )
    measure: str = "tourists"
    total: str = "total_tourists"
    partition_field: str = "period_date"
    partition_unit: str = "month"

    @property
    def keys(self) -> tuple[str, ...]:
        return self.leading_keys + self.extra_keys

    @property
    def columns(self) -> list[str]:
        return [*self.keys, self.total]

    @property
    def layout(self) -> Layout:
        """Layout of the stored mart table."""
        return Layout(self.partition_field, self.partition_unit, self.cluster_fields)


MART_BY_ACCOMMODATION = Mart(
    name="mart_by_accommodation",
    cube=ACCOMMODATIONS,
    extra_keys=("accommodation_type_code", "accommodation_type", "accommodation_category"),
    excluded_totals=("accommodation_type_code", "country_code"),
    cluster_fields=("country_code", "accommodation_type_code"),
)

MART_BY_DEMOGRAPHICS = Mart(
    name="mart_by_demographics",
    cube=AGE_SEX,
    extra_keys=("sex_code", "sex", "age_group_code", "age_group"),
    excluded_totals=("sex_code", "age_group_code", "country_code"),
    cluster_fields=("country_code", "sex_code", "age_group_code"),
)

MARTS: tuple[Mart, ...] = (MART_BY_ACCOMMODATION, MART_BY_DEMOGRAPHICS)
