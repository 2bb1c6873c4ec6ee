"""Dashboard questions over the accommodation and demographics marts.

Question 1: what share of tourists uses each accommodation category, and how
does it vary by country, year and territory. Question 2: how the age and sex
profile changes from year to year. Plus time series, rankings and indices
over the same marts. Each job reads the raw table lazily, so the scan reads
only the columns the question needs, and sums the mart's detail rows
directly to the question's grain: a sum of mart cells is the sum of the rows
behind them, so no job needs the mart's near-unique grouping.

The ``*_of`` operators take any DataFrame with the mart's columns: a stored
mart read from the catalog or the detail rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.functions.periods import year_from_date
from tourcube.operators.analysis import (
    change_from_earlier,
    conditional_sum,
    percent,
    share_within,
    sum_by,
    top_n,
    trailing_total,
)
from tourcube.operators.filters import drop_null_measure, exclude_annual, exclude_totals, selector_filter
from tourcube.plans.cubes import MART_BY_ACCOMMODATION, MART_BY_DEMOGRAPHICS, REVENUE
from tourcube.queries.tables import (
    CLEANED_REVENUE_SQL,
    MART_BY_ACCOMMODATION_SQL,
    MART_BY_DEMOGRAPHICS_SQL,
    cleaned_rows,
    mart_detail_rows,
)

YOUNGER_BAND = "Y16T44"
OLDER_BAND = "Y_GE44"


def _accommodation(spark: SparkSession, folder: str) -> DataFrame:
    return mart_detail_rows(spark, folder, MART_BY_ACCOMMODATION)


def _demographics(spark: SparkSession, folder: str) -> DataFrame:
    return mart_detail_rows(spark, folder, MART_BY_DEMOGRAPHICS)


# --- Question 1: accommodation categories ----------------------------------


def category_share_of(
    mart: DataFrame, year: Iterable[int] | None = None, country_name: Iterable[str] | None = None
) -> DataFrame:
    """Each category's percentage of all tourists after the optional selectors."""
    selected = selector_filter(mart, {"year": year, "country_name": country_name})
    return share_within(selected, ["accommodation_category"])


def category_share(
    spark: SparkSession, folder: str, year: Iterable[int] | None = None, country_name: Iterable[str] | None = None
) -> DataFrame:
    return category_share_of(_accommodation(spark, folder), year, country_name)


CATEGORY_SHARE_SQL = f"""
SELECT accommodation_category, CAST(sum(total_tourists) AS BIGINT) AS total_tourists,
  CASE WHEN sum(sum(total_tourists)) OVER () != 0
       THEN CAST(100 * sum(total_tourists) AS DOUBLE) / sum(sum(total_tourists)) OVER () END AS share_pct
FROM ({MART_BY_ACCOMMODATION_SQL}) GROUP BY accommodation_category
"""


def category_share_by_country_of(mart: DataFrame, year: Iterable[int] | None = None) -> DataFrame:
    """Each category's percentage within each country of residence (label), after the year selector."""
    selected = selector_filter(mart, {"year": year})
    return share_within(selected, ["country_name", "accommodation_category"], ["country_name"])


def category_share_by_country(spark: SparkSession, folder: str, year: Iterable[int] | None = None) -> DataFrame:
    return category_share_by_country_of(_accommodation(spark, folder), year)


def _share_sql(by: str, within: str) -> str:
    return f"""
SELECT {by}, CAST(sum(total_tourists) AS BIGINT) AS total_tourists,
  CASE WHEN sum(sum(total_tourists)) OVER (PARTITION BY {within}) != 0
       THEN CAST(100 * sum(total_tourists) AS DOUBLE) / sum(sum(total_tourists)) OVER (PARTITION BY {within}) END AS share_pct
FROM ({MART_BY_ACCOMMODATION_SQL}) GROUP BY {by}
"""


CATEGORY_SHARE_BY_COUNTRY_SQL = _share_sql("country_name, accommodation_category", "country_name")


def category_share_by_year_of(mart: DataFrame, country_name: Iterable[str] | None = None) -> DataFrame:
    """Each category's percentage within each year, after the country selector."""
    selected = selector_filter(mart, {"country_name": country_name})
    return share_within(selected, ["year", "accommodation_category"], ["year"])


def category_share_by_year(spark: SparkSession, folder: str, country_name: Iterable[str] | None = None) -> DataFrame:
    return category_share_by_year_of(_accommodation(spark, folder), country_name)


CATEGORY_SHARE_BY_YEAR_SQL = _share_sql("year, accommodation_category", "year")


def category_share_by_territory_of(mart: DataFrame) -> DataFrame:
    """Each category's percentage within each territory code (islands included)."""
    return share_within(mart, ["territory_code", "accommodation_category"], ["territory_code"])


def category_share_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    return category_share_by_territory_of(_accommodation(spark, folder))


CATEGORY_SHARE_BY_TERRITORY_SQL = _share_sql("territory_code, accommodation_category", "territory_code")


def tourists_over_time_of(mart: DataFrame) -> DataFrame:
    """Total tourists per quarter over the whole period."""
    return sum_by(mart, ["period_date", "year", "quarter"])


def tourists_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return tourists_over_time_of(_accommodation(spark, folder))


TOURISTS_OVER_TIME_SQL = f"""
SELECT period_date, year, quarter, CAST(sum(total_tourists) AS BIGINT) AS total_tourists
FROM ({MART_BY_ACCOMMODATION_SQL}) GROUP BY ALL
"""


def seasonality_by_category_of(mart: DataFrame) -> DataFrame:
    """Each quarter's share of its year's tourists, per category."""
    return share_within(
        mart, ["year", "quarter", "accommodation_category"], ["year", "accommodation_category"], share="season_pct"
    )


def seasonality_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return seasonality_by_category_of(_accommodation(spark, folder))


SEASONALITY_BY_CATEGORY_SQL = f"""
SELECT year, quarter, accommodation_category, CAST(sum(total_tourists) AS BIGINT) AS total_tourists,
  CASE WHEN sum(sum(total_tourists)) OVER (PARTITION BY year, accommodation_category) != 0
       THEN CAST(100 * sum(total_tourists) AS DOUBLE)
            / sum(sum(total_tourists)) OVER (PARTITION BY year, accommodation_category) END AS season_pct
FROM ({MART_BY_ACCOMMODATION_SQL}) GROUP BY year, quarter, accommodation_category
"""


def _per_category_quarter(mart: DataFrame) -> DataFrame:
    return sum_by(mart, ["period_date", "accommodation_category"])


def quarterly_yoy_by_category_of(mart: DataFrame) -> DataFrame:
    """Change against the same quarter of the previous year, per category."""
    per_quarter = _per_category_quarter(mart).withColumns(
        {"_year": F.year("period_date"), "_quarter": F.quarter("period_date")}
    )
    changed = change_from_earlier(per_quarter, ["accommodation_category", "_quarter"], "_year")
    return changed.select(
        "period_date", "accommodation_category", "total_tourists", "prev_tourists", "change", "change_pct"
    )


def quarterly_yoy_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly_yoy_by_category_of(_accommodation(spark, folder))


QUARTERLY_YOY_BY_CATEGORY_SQL = f"""
WITH q AS (
  SELECT period_date, accommodation_category, CAST(sum(total_tourists) AS BIGINT) AS total_tourists
  FROM ({MART_BY_ACCOMMODATION_SQL}) GROUP BY ALL
)
SELECT c.period_date, c.accommodation_category, c.total_tourists, p.total_tourists AS prev_tourists,
  c.total_tourists - p.total_tourists AS change,
  CASE WHEN p.total_tourists != 0
       THEN CAST(100 * (c.total_tourists - p.total_tourists) AS DOUBLE) / p.total_tourists END AS change_pct
FROM q c LEFT JOIN q p
  ON p.accommodation_category IS NOT DISTINCT FROM c.accommodation_category
 AND p.period_date = CAST(c.period_date - INTERVAL 1 YEAR AS DATE)
"""


def trailing_four_quarter_total_of(mart: DataFrame) -> DataFrame:
    """Sum over each quarter and the three calendar quarters before it, per category."""
    per_quarter = _per_category_quarter(mart).withColumnRenamed("total_tourists", "quarter_total")
    rolled = trailing_total(per_quarter, ["accommodation_category"])
    return rolled.select("accommodation_category", "period_date", "quarter_total", "trailing_total", "quarters_present")


def trailing_four_quarter_total(spark: SparkSession, folder: str) -> DataFrame:
    return trailing_four_quarter_total_of(_accommodation(spark, folder))


TRAILING_FOUR_QUARTER_TOTAL_SQL = f"""
WITH q AS (
  SELECT accommodation_category, period_date, CAST(sum(total_tourists) AS BIGINT) AS quarter_total
  FROM ({MART_BY_ACCOMMODATION_SQL}) GROUP BY ALL
)
SELECT c.accommodation_category, c.period_date, c.quarter_total,
  CAST(sum(p.quarter_total) AS BIGINT) AS trailing_total, CAST(count(*) AS INTEGER) AS quarters_present
FROM q c JOIN q p
  ON p.accommodation_category IS NOT DISTINCT FROM c.accommodation_category
 AND p.period_date <= c.period_date
 AND p.period_date > CAST(c.period_date - INTERVAL 12 MONTH AS DATE)
GROUP BY c.accommodation_category, c.period_date, c.quarter_total
"""


def recovery_vs_2019(spark: SparkSession, folder: str, base_year: int = 2019) -> DataFrame:
    return recovery_vs_2019_of(_accommodation(spark, folder), base_year)


def recovery_vs_2019_of(mart: DataFrame, base_year: int = 2019) -> DataFrame:
    """Tourists per quarter and category as an index of the same quarter of the base year."""
    per_quarter = _per_category_quarter(mart)
    base = F.sum(F.when(F.year("period_date") == base_year, F.col("total_tourists"))).over(
        Window.partitionBy("accommodation_category", F.quarter("period_date"))
    )
    return per_quarter.withColumn("base_2019", base).withColumn(
        "index_2019", percent(F.col("total_tourists"), F.col("base_2019"))
    )


RECOVERY_VS_2019_SQL = f"""
WITH q AS (
  SELECT period_date, accommodation_category, CAST(sum(total_tourists) AS BIGINT) AS total_tourists
  FROM ({MART_BY_ACCOMMODATION_SQL}) GROUP BY ALL
)
SELECT c.period_date, c.accommodation_category, c.total_tourists, b.total_tourists AS base_2019,
  CASE WHEN b.total_tourists != 0 THEN CAST(100 * c.total_tourists AS DOUBLE) / b.total_tourists END AS index_2019
FROM q c LEFT JOIN q b
  ON b.accommodation_category IS NOT DISTINCT FROM c.accommodation_category
 AND year(b.period_date) = 2019 AND quarter(b.period_date) = quarter(c.period_date)
"""


def country_yoy_of(mart: DataFrame) -> DataFrame:
    """Year-over-year change per country of residence code."""
    return change_from_earlier(sum_by(mart, ["country_code", "year"]), ["country_code"], "year")


def country_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return country_yoy_of(_accommodation(spark, folder))


COUNTRY_YOY_SQL = f"""
WITH y AS (
  SELECT country_code, year, CAST(sum(total_tourists) AS BIGINT) AS total_tourists
  FROM ({MART_BY_ACCOMMODATION_SQL}) GROUP BY ALL
)
SELECT c.country_code, c.year, c.total_tourists, p.total_tourists AS prev_tourists,
  c.total_tourists - p.total_tourists AS change,
  CASE WHEN p.total_tourists != 0
       THEN CAST(100 * (c.total_tourists - p.total_tourists) AS DOUBLE) / p.total_tourists END AS change_pct
FROM y c LEFT JOIN y p ON p.country_code = c.country_code AND p.year = c.year - 1
"""


def top_origin_countries(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return top_origin_countries_of(_accommodation(spark, folder), n)


def top_origin_countries_of(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries of residence with most tourists in each year (a top-k report)."""
    per_year = sum_by(mart, ["year", "country_code"])
    ranked = top_n(per_year, ["year"], [F.col("total_tourists").desc(), F.col("country_code").asc()], n)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "country_code", "total_tourists")


TOP_ORIGIN_COUNTRIES_SQL = f"""
SELECT year, rank, country_code, total_tourists FROM (
  SELECT year, country_code, total_tourists,
    CAST(row_number() OVER (PARTITION BY year ORDER BY total_tourists DESC, country_code ASC) AS INTEGER) AS rank
  FROM (SELECT year, country_code, CAST(sum(total_tourists) AS BIGINT) AS total_tourists
        FROM ({MART_BY_ACCOMMODATION_SQL}) GROUP BY ALL)
) WHERE rank <= 10
"""

# --- Question 2: age and sex profile ---------------------------------------


def yearly_by_age_group_of(mart: DataFrame, sex: Iterable[str] | None = None) -> DataFrame:
    return sum_by(selector_filter(mart, {"sex": sex}), ["year", "age_group"])


def yearly_by_age_group(spark: SparkSession, folder: str, sex: Iterable[str] | None = None) -> DataFrame:
    """Tourists per year and age group label, after the optional sex selector."""
    return yearly_by_age_group_of(_demographics(spark, folder), sex)


YEARLY_BY_AGE_GROUP_SQL = f"""
SELECT year, age_group, CAST(sum(total_tourists) AS BIGINT) AS total_tourists
FROM ({MART_BY_DEMOGRAPHICS_SQL}) GROUP BY ALL
"""


def yearly_by_age_group_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_by_age_group_pivot_of(_demographics(spark, folder))


def yearly_by_age_group_pivot_of(mart: DataFrame) -> DataFrame:
    """One row per year with the two known bands side by side and all other bands together."""
    code = F.col("age_group_code")
    return mart.groupBy("year").agg(
        conditional_sum("total_tourists", code == YOUNGER_BAND).alias("y16t44"),
        conditional_sum("total_tourists", code == OLDER_BAND).alias("y_ge44"),
        conditional_sum("total_tourists", ~code.isin(YOUNGER_BAND, OLDER_BAND)).alias("other_ages"),
    )


YEARLY_BY_AGE_GROUP_PIVOT_SQL = f"""
SELECT year,
  CAST(coalesce(sum(total_tourists) FILTER (WHERE age_group_code = 'Y16T44'), 0) AS BIGINT) AS y16t44,
  CAST(coalesce(sum(total_tourists) FILTER (WHERE age_group_code = 'Y_GE44'), 0) AS BIGINT) AS y_ge44,
  CAST(coalesce(sum(total_tourists) FILTER (WHERE age_group_code NOT IN ('Y16T44', 'Y_GE44')), 0) AS BIGINT) AS other_ages
FROM ({MART_BY_DEMOGRAPHICS_SQL}) GROUP BY year
"""


def age_band_crossover(spark: SparkSession, folder: str) -> DataFrame:
    return age_band_crossover_of(_demographics(spark, folder))


def age_band_crossover_of(mart: DataFrame) -> DataFrame:
    """Per year, whether tourists aged 16 to 44 outnumber those aged 44 and over."""
    code = F.col("age_group_code")
    per_year = mart.groupBy("year").agg(
        conditional_sum("total_tourists", code == YOUNGER_BAND).alias("younger"),
        conditional_sum("total_tourists", code == OLDER_BAND).alias("older"),
    )
    return per_year.withColumn("younger_exceeds", F.col("younger") > F.col("older"))


AGE_BAND_CROSSOVER_SQL = f"""
SELECT year, younger, older, younger > older AS younger_exceeds FROM (
  SELECT year,
    CAST(coalesce(sum(total_tourists) FILTER (WHERE age_group_code = 'Y16T44'), 0) AS BIGINT) AS younger,
    CAST(coalesce(sum(total_tourists) FILTER (WHERE age_group_code = 'Y_GE44'), 0) AS BIGINT) AS older
  FROM ({MART_BY_DEMOGRAPHICS_SQL}) GROUP BY year)
"""


def demographics_yoy_of(mart: DataFrame, sex: Iterable[str] | None = None) -> DataFrame:
    """Change from the previous calendar year per age group label, after the optional sex selector."""
    return change_from_earlier(yearly_by_age_group_of(mart, sex), ["age_group"], "year")


def demographics_yoy(spark: SparkSession, folder: str, sex: Iterable[str] | None = None) -> DataFrame:
    return demographics_yoy_of(_demographics(spark, folder), sex)


def _yoy_sql(segment: tuple[str, ...]) -> str:
    cols = ", ".join(segment)
    on = " AND ".join(f"p.{c} IS NOT DISTINCT FROM c.{c}" for c in segment)
    picked = ", ".join(f"c.{c}" for c in segment)
    return f"""
WITH y AS (
  SELECT year, {cols}, CAST(sum(total_tourists) AS BIGINT) AS total_tourists
  FROM ({MART_BY_DEMOGRAPHICS_SQL}) GROUP BY ALL
)
SELECT c.year, {picked}, c.total_tourists, p.total_tourists AS prev_tourists,
  c.total_tourists - p.total_tourists AS change,
  CASE WHEN p.total_tourists != 0
       THEN CAST(100 * (c.total_tourists - p.total_tourists) AS DOUBLE) / p.total_tourists END AS change_pct
FROM y c LEFT JOIN y p ON {on} AND p.year = c.year - 1
"""


DEMOGRAPHICS_YOY_SQL = _yoy_sql(("age_group",))


def demographics_yoy_by_sex_of(mart: DataFrame) -> DataFrame:
    """Change from the previous calendar year per sex and age group label."""
    return change_from_earlier(sum_by(mart, ["year", "sex", "age_group"]), ["sex", "age_group"], "year")


def demographics_yoy_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    return demographics_yoy_by_sex_of(_demographics(spark, folder))


DEMOGRAPHICS_YOY_BY_SEX_SQL = _yoy_sql(("sex", "age_group"))


def sex_age_distribution_of(mart: DataFrame, year: Iterable[int] | None = None) -> DataFrame:
    """Each sex and age-group segment as a share of all tourists, after the year selector."""
    return share_within(selector_filter(mart, {"year": year}), ["sex", "age_group"])


def sex_age_distribution(spark: SparkSession, folder: str, year: Iterable[int] | None = None) -> DataFrame:
    return sex_age_distribution_of(_demographics(spark, folder), year)


SEX_AGE_DISTRIBUTION_SQL = f"""
SELECT sex, age_group, CAST(sum(total_tourists) AS BIGINT) AS total_tourists,
  CASE WHEN sum(sum(total_tourists)) OVER () != 0
       THEN CAST(100 * sum(total_tourists) AS DOUBLE) / sum(sum(total_tourists)) OVER () END AS share_pct
FROM ({MART_BY_DEMOGRAPHICS_SQL}) GROUP BY sex, age_group
"""


def sex_age_share_by_year_of(mart: DataFrame) -> DataFrame:
    """Each sex and age-group segment's share of its year's tourists."""
    return share_within(mart, ["year", "sex", "age_group"], ["year"])


def sex_age_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return sex_age_share_by_year_of(_demographics(spark, folder))


SEX_AGE_SHARE_BY_YEAR_SQL = f"""
SELECT year, sex, age_group, CAST(sum(total_tourists) AS BIGINT) AS total_tourists,
  CASE WHEN sum(sum(total_tourists)) OVER (PARTITION BY year) != 0
       THEN CAST(100 * sum(total_tourists) AS DOUBLE) / sum(sum(total_tourists)) OVER (PARTITION BY year) END AS share_pct
FROM ({MART_BY_DEMOGRAPHICS_SQL}) GROUP BY year, sex, age_group
"""


def demographic_trend_by_quarter_of(mart: DataFrame) -> DataFrame:
    """Tourists per quarter for each sex and age-group code segment."""
    return sum_by(mart, ["period_date", "sex_code", "age_group_code"])


def demographic_trend_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return demographic_trend_by_quarter_of(_demographics(spark, folder))


DEMOGRAPHIC_TREND_BY_QUARTER_SQL = f"""
SELECT period_date, sex_code, age_group_code, CAST(sum(total_tourists) AS BIGINT) AS total_tourists
FROM ({MART_BY_DEMOGRAPHICS_SQL}) GROUP BY ALL
"""

# --- Selectors and the income-level cube -------------------------------------


def selector_values_of(accommodation_mart: DataFrame, demographics_mart: DataFrame) -> DataFrame:
    """The distinct non-NULL years, country names and sexes the drop-downs offer."""
    accommodation = accommodation_mart.selectExpr(
        "stack(2, 'year', CAST(year AS STRING), 'country_name', country_name) AS (selector, value)"
    )
    demographics = demographics_mart.select(F.lit("sex").alias("selector"), F.col("sex").alias("value"))
    return accommodation.unionByName(demographics).where(F.col("value").isNotNull()).distinct()


def selector_values(spark: SparkSession, folder: str) -> DataFrame:
    return selector_values_of(_accommodation(spark, folder), _demographics(spark, folder))


SELECTOR_VALUES_SQL = f"""
SELECT DISTINCT 'year' AS selector, CAST(year AS VARCHAR) AS value FROM ({MART_BY_ACCOMMODATION_SQL}) WHERE year IS NOT NULL
UNION
SELECT DISTINCT 'country_name', country_name FROM ({MART_BY_ACCOMMODATION_SQL}) WHERE country_name IS NOT NULL
UNION
SELECT DISTINCT 'sex', sex FROM ({MART_BY_DEMOGRAPHICS_SQL}) WHERE sex IS NOT NULL
"""


def income_level_share(spark: SparkSession, folder: str, measure_code: str = "TURISTAS") -> DataFrame:
    """Share of tourists per income band and year: tourist figures only, no subtotals."""
    cleaned = cleaned_rows(spark, folder, REVENUE)
    counted = exclude_annual(
        exclude_totals(drop_null_measure(cleaned.where(F.col("medidas_code") == measure_code)),
                       ["nivel_ingresos_code", "pais_residencia_code"])
    )
    per_band = counted.withColumn("year", year_from_date("period_date"))
    return share_within(
        per_band, ["year", F.col("nivel_ingresos_code").alias("income_level_code")], ["year"],
        value="obs_value", out="tourists",
    )


INCOME_LEVEL_SHARE_SQL = f"""
SELECT CAST(year(period_date) AS BIGINT) AS year, nivel_ingresos_code AS income_level_code,
  CAST(sum(obs_value) AS BIGINT) AS tourists,
  CASE WHEN sum(sum(obs_value)) OVER (PARTITION BY year(period_date)) != 0
       THEN CAST(100 * sum(obs_value) AS DOUBLE) / sum(sum(obs_value)) OVER (PARTITION BY year(period_date)) END AS share_pct
FROM ({CLEANED_REVENUE_SQL})
WHERE medidas_code = 'TURISTAS' AND obs_value IS NOT NULL AND period_date IS NOT NULL
  AND nivel_ingresos_code != '_T' AND pais_residencia_code != '_T'
GROUP BY year(period_date), nivel_ingresos_code
"""
