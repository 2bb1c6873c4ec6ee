"""The history of a cube's figures, from which any earlier delivery can be read back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.functions.measures import lenient_long
from tourcube.operators.figures import STATUS, settled
from tourcube.sources.versions import current_partitions, current_version, read_version
from tourcube.sources.warehouse import NO_VALUE, Layout, store_table

CELL = ("territorio_code", "time_period_code", "pais_residencia_code", "tipo_alojamiento_code", "medidas_code")
ENDED = "last_delivery"


def record_delivery(spark: SparkSession, raw: DataFrame, number: int, table: str, path: str, cell: Sequence[str] = CELL, measure: str = "obs_value") -> int:
    """Record a complete delivery on top of the history in ``table``, stored at ``path``; returns the rows written.

    A row holds a cell, its figure, and the first and last delivery that gave it without a break; ``last_delivery`` is
    NULL while it is valid. The history is partitioned by it, so only figures still valid are read and
    written; those that ended earlier stay in their files. A delivery may be recorded again, also with other
    rows, until the next one is. Its namespace must exist.
    """
    version = current_version(spark, path) or path
    stored = current_partitions(spark, version)
    open_rows, ended = f"{ENDED}={NO_VALUE}", f"{ENDED}={number - 1}"
    if later := [name for name in stored if name != open_rows and int(name.partition("=")[2]) >= number]:
        raise ValueError(f"deliveries after {number} are recorded already: {later}")
    none = F.lit(None).cast("struct<figure:bigint,first_delivery:int>")
    rows = raw.select(*cell, STATUS, lenient_long(measure).alias("new"), none.alias("old")).where("new IS NOT NULL")
    if chosen := {open_rows, ended} & set(stored):
        # What this delivery ended or began when it was recorded before is taken back first.
        valid = read_version(spark, version, ENDED, chosen).where(F.col("first_delivery") < number)
        valid = valid.select(*cell, F.lit(None).cast("string").alias(STATUS), F.lit(None).cast("long").alias("new"), F.struct(F.col(measure).alias("figure"), "first_delivery").alias("old"))
        rows = rows.unionByName(valid)
    # The delivery's figures are settled in the same grouping that finds their history, so that cells are shuffled once.
    cells = rows.groupBy(*cell).agg(settled(F.col("new")).alias("new"), F.max("old").alias("old"))
    same = F.coalesce(F.col("new") == F.col("old.figure"), F.lit(False))

    def row(figure, first, last):
        return F.struct(figure.alias(measure), first.cast("int").alias("first_delivery"), last.cast("int").alias(ENDED))

    kept = F.when(F.col("old").isNotNull(), row(F.col("old.figure"), F.col("old.first_delivery"), F.when(~same, number - 1)))
    begun = F.when(~same & F.col("new").isNotNull(), row(F.col("new"), F.lit(number), F.lit(None)))
    history = cells.select(*cell, F.explode(F.array_compact(F.array(kept, begun))).alias("row")).select(*cell, "row.*")
    others = {name: folder for name, folder in stored.items() if name not in (open_rows, ended)}
    return store_table(history, table, path, Layout(ENDED, "delivery", tuple(cell)), others, gather=False)


def figures_at(history: DataFrame, number: int) -> DataFrame:
    """The figures as delivery ``number`` gave them."""
    valid = (F.col("first_delivery") <= number) & (F.col(ENDED).isNull() | (F.col(ENDED) >= number))
    return history.where(valid).drop("first_delivery", ENDED)
