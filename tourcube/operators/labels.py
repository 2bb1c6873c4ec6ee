"""One label for each code, however its spellings drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_dictionary(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """``dimension, code, label_en, label_es``: the label found on most rows of each code, over all tables together.

    ``tables`` maps a name to raw rows and their dimensions. Labels are compared as delivered. Missing and empty ones don't
    count; a code without any other has none. Of labels on equally many rows the first by code point is taken.
    Rows are counted on each task first, so a frequent code costs the shuffle a row per task and spelling.
    """
    parts = []
    for rows, dimensions in tables.values():
        labels = [F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_code").alias("code"), F.col(f"{d}_en").alias("en"), F.col(f"{d}_es").alias("es")) for d in dimensions]
        parts.append(rows.select(F.explode(F.array(*labels)).alias("_label")).select("_label.*").groupBy("dimension", "code", "en", "es").agg(F.count("*").alias("rows")))
    counted = reduce(DataFrame.unionByName, parts).where("code IS NOT NULL")
    spelt = F.explode(F.create_map(F.lit("en"), "en", F.lit("es"), "es")).alias("language", "label")
    counted = counted.select("dimension", "code", "rows", spelt).groupBy("dimension", "code", "language", "label").agg(F.sum("rows").alias("rows"))

    def most_frequent(language: str) -> Column:
        told = F.when((F.col("language") == language) & (F.col("label") != ""), F.struct((-F.col("rows")).alias("fewer"), "label"))
        return F.min(told)["label"].alias(f"label_{language}")

    return counted.groupBy("dimension", "code").agg(most_frequent("en"), most_frequent("es"))
