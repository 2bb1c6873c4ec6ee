"""Equal documents across deliveries, screened by one static filter for each stored snapshot."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcube.llm import fuse_filter
from tourcube.llm.scratch import Scratch

BUCKET_DIGESTS = 200_000
#: Bits of the filter over the ids whose texts are compared: 16 MB at most, however many ids there are.
ID_BITS = 1 << 27
FILTER = "bucket long, seed int, segment long, segments long, slots binary"


def normalised(text: str) -> F.Column:
    """The text without ASCII white space; empty for NULL."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), " \t\n\x0b\x0c\r", "")


def text_groups(rows: DataFrame) -> DataFrame:
    """One row for each digest of a delivery: its size and the row that stays, the longest, then of smallest id."""
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("best")
    return rows.groupBy("digest").agg(best, F.count("*").alias("group_size"))


class Snapshot:
    """The distinct texts of a delivery, stored for good in buckets by digest, with a filter for each bucket."""

    def __init__(self, groups: DataFrame, scratch: Scratch, name: str) -> None:
        groups = scratch.keep(groups, f"{name}-groups")
        self.buckets = max(1, -(-groups.count() // BUCKET_DIGESTS))
        self.groups = groups

        def build(bucket: pd.DataFrame) -> pd.DataFrame:
            built = fuse_filter.build(bucket["key"].to_numpy().view(np.uint64))
            return pd.DataFrame([(bucket["bucket"].iloc[0], *built)], columns=["bucket", "seed", "segment", "segments", "slots"])

        self.filters = scratch.keep(self._keyed(groups).groupBy("bucket").applyInPandas(build, FILTER), f"{name}-filters")

    def _keyed(self, groups: DataFrame) -> DataFrame:
        key = F.xxhash64("digest")
        return groups.select("digest", key.alias("key"), F.pmod(key, F.lit(self.buckets)).alias("bucket"))

    def screen(self, groups: DataFrame) -> DataFrame:
        """The digests that the filters let through: all that the snapshot has, and a few others."""

        def look(incoming: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            if not len(incoming) or not len(filters):
                return incoming[["digest"]][:0]
            built = next(filters[["seed", "segment", "segments", "slots"]].itertuples(index=False, name=None))
            return incoming.loc[fuse_filter.contains(built, incoming["key"].to_numpy().view(np.uint64)), ["digest"]]

        return self._keyed(groups).groupBy("bucket").cogroup(self.filters.groupBy("bucket")).applyInPandas(look, "digest binary")


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is among ``ids``, and a few others, found without a shuffle of the rows."""
    place = F.pmod(F.xxhash64("id"), F.lit(ID_BITS))
    bit, part = F.bitmap_bit_position(place), F.bitmap_bucket_number(place)
    bits = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    octet = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bits), part == F.col("part")).where(F.getbit(octet, (bit % 8).cast("int")) == 1).select(*rows.columns)


def check_bytes(delivered: DataFrame, pairs: DataFrame, doc_id: str, text: str) -> None:
    """Compare the texts behind each pair of equal digests; fails if any two differ."""
    sides = pairs.selectExpr("digest AS pair_digest", "explode(array(new.best.doc_id, old.best.doc_id)) AS pair_id").distinct()
    texts = rows_with_ids(delivered.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), sides.select(F.col("pair_id").alias("id")))
    texts = texts.select("id", normalised("text").alias("norm")).withColumn("digest", F.unhex(F.sha2("norm", 256)))
    # The pairs grow with the table, so both sides are shuffled at any size.
    both = texts.join(sides.hint("merge"), (F.col("digest") == F.col("pair_digest")) & F.col("id").eqNullSafe(F.col("pair_id")))
    differ = both.groupBy("digest").agg((F.min("norm") != F.max("norm")).alias("differ")).where("differ")
    if differ.count():
        raise ValueError("different texts share a SHA-256 digest")


def _side(delivery: int, name: str) -> F.Column:
    return F.struct(F.lit(delivery).alias("delivery"), "best", "group_size").alias(name)


def exact_duplicates(delivered: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", delivery: str = "delivery") -> DataFrame:
    """Find equal texts in a table of deliveries numbered from 0; rows without a number came before all others.

    Texts are equal when they are the same without ASCII white space; NULL counts as empty. Each delivery is
    grouped by digest for itself. Its digests are then screened against the snapshots of the deliveries
    before it; what passes a filter is looked up in the snapshot's buckets, and the bytes of both texts
    are compared before the groups are joined. A text that no filter lets through keeps its delivery's group.

    Returns a row for each row: ``doc_id, keep_id, group_size, kept, text_sha256``. The row with the most
    code points stays, then that of the smallest id (NULL last). Of repeated rows with one id, all are kept.
    """
    norm = normalised(text)
    rows = delivered.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(delivery).cast("int"), F.lit(-1)).alias("delivery"), F.unhex(F.sha2(norm, 256)).alias("digest"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("length"),
    )
    rows = scratch.keep(rows, "digests")
    numbers = sorted(r[0] for r in rows.select("delivery").distinct().collect())
    snapshots: list[Snapshot] = []
    checked: list[DataFrame] = []
    for number in numbers:
        groups = scratch.keep(text_groups(rows.where(F.col("delivery") == number)), f"new-{number}")
        for place, snapshot in enumerate(snapshots):
            passed = snapshot.screen(groups)
            pairs = groups.join(passed, "digest", "left_semi").select("digest", _side(number, "new"))
            pairs = pairs.join(snapshot.groups.select("digest", _side(numbers[place], "old")), "digest")
            pairs = scratch.keep(pairs, f"pairs-{number}-{place}")
            check_bytes(delivered, pairs, doc_id, text)
            checked.append(pairs)
        snapshots.append(Snapshot(groups, scratch, f"snapshot-{number}"))
    if not snapshots:
        return rows.selectExpr("doc_id", "doc_id AS keep_id", "0L AS group_size", "true AS kept", "'' AS text_sha256")
    own = [snapshot.groups.withColumn("delivery", F.lit(number)) for number, snapshot in zip(numbers, snapshots)]
    merged = reduce(DataFrame.union, own)
    if checked:
        sides = reduce(DataFrame.union, checked).select("digest", F.explode(F.array("new", "old")).alias("side")).distinct()
        joined = sides.groupBy("digest").agg(F.min("side.best").alias("joined_best"), F.sum("side.group_size").alias("joined_size"))
        # The joined groups grow with the table, so both sides are shuffled at any size.
        merged = merged.join(joined.hint("merge"), "digest", "left")
        merged = merged.select("delivery", "digest", F.coalesce("joined_best", "best").alias("best"), F.coalesce("joined_size", "group_size").alias("group_size"))
    merged = scratch.keep(merged.select("delivery", "digest", F.col("best.doc_id").alias("keep_id"), "group_size"), "merged")
    return rows.join(merged, ["delivery", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
