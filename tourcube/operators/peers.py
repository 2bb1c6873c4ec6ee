"""Items whose figures are spread most alike over the same features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ITEMS = 2_000


def _totals(figures: DataFrame, item: str, features: Sequence[str], value: str) -> DataFrame:
    """Rows ``item, feature, amount``; a combination of features is known by a 64-bit hash, as each item's goes to every block."""
    # A NULL field is missing from the text, which tells it apart from every value.
    feature = F.xxhash64(F.to_json(F.struct(*features))).alias("feature")
    totals = figures.where(F.col(item).isNotNull()).groupBy(F.col(item).alias("item"), feature)
    return totals.agg(F.sum(value).cast("double").alias("amount")).where("amount != 0")


def _unit_rows(profiles: pd.DataFrame, features: pd.Index) -> np.ndarray:
    rows = np.zeros((len(profiles), len(features)))
    owner = np.repeat(np.arange(len(profiles)), profiles["amounts"].map(len))
    rows[owner, features.get_indexer(np.concatenate(list(profiles["features"])))] = np.concatenate(list(profiles["amounts"]))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def most_alike(figures: DataFrame, item: str, features: Sequence[str], value: str, most: int = 10) -> DataFrame:
    """For each item the ``most`` others of highest cosine: rows ``item, peer, peer_rank, similarity``.

    An item's profile is its total ``value`` for each combination of ``features``, where NULL is a value of its
    own; a combination it lacks counts 0. So size doesn't matter, only how the total is spread. Items of nothing
    but zeros and those without a name are left out. Where there are fewer others, all are returned. Equal cosines are
    ranked by name.

    Every item is compared with all others, in blocks of about 2,000 by 2,000; of each block only an item's best
    ``most`` go on to the ranking.
    """
    totals = _totals(figures, item, features, value)
    blocks = -(-totals.agg(F.count_distinct("item")).first()[0] // BLOCK_ITEMS)
    profiles = totals.groupBy("item").agg(F.collect_list(F.struct("feature", "amount")).alias("cells"))
    profiles = profiles.select("item", F.col("cells.feature").alias("features"), F.col("cells.amount").alias("amounts"))
    profiles = profiles.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(max(blocks, 1))))
    each = F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)).cast("array<long>"))
    asking = profiles.withColumnRenamed("block", "own").withColumn("other", each)
    asked = profiles.withColumnRenamed("block", "other").withColumn("own", each)

    def compare(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(other):
            return pd.DataFrame({"item": [], "peer": [], "similarity": []})
        other = other.sort_values("item")  # so that of equal cosines the first names are kept
        known = pd.Index(np.concatenate([*own["features"], *other["features"]])).unique()
        cosines = _unit_rows(own, known) @ _unit_rows(other, known).T
        names, peers = own["item"].to_numpy(), other["item"].to_numpy()
        cosines[names[:, None] == peers] = -np.inf
        best = np.argsort(-cosines, axis=1, kind="stable")[:, :most]
        found = pd.DataFrame({"item": np.repeat(names, best.shape[1]), "peer": peers[best.ravel()], "similarity": np.take_along_axis(cosines, best, 1).ravel()})
        return found[np.isfinite(found["similarity"])]

    kind = figures.schema[item].dataType.simpleString()
    keys = ["own", "other"]
    found = asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, f"item {kind}, peer {kind}, similarity double")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "peer"))
    return found.select("item", "peer", rank.alias("peer_rank"), "similarity").where(F.col("peer_rank") <= most)
