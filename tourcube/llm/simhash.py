"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcube.llm.components import connected_components
from tourcube.llm.scratch import Scratch

HASHES_AT_ONCE = 100_000
CROWD = 64


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words.

    Words are runs of anything but ASCII white space, with A-Z lowered. A text of fewer words is one
    shingle; a text without words, or NULL, has fingerprint 0. A bit is 1 if it is 1 in more than
    half of the shingles' XXH64 hashes.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    words = min(words, len(found))
    total, ones = len(found) - words + 1, np.zeros(64, np.int64)
    for at in range(0, total, HASHES_AT_ONCE):
        part = found[at : min(at + HASHES_AT_ONCE, total) + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) for every row."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["fingerprint"] = [fingerprint(t, words) for t in batch.pop("text")]
            yield batch

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(work, "doc_id long, fingerprint long")


def _ball(bits: int, radius: int) -> Column:
    """All patterns of up to ``radius`` ones in ``bits`` bits; none for a negative radius."""
    patterns = [sum(1 << bit for bit in ones) for size in range(radius + 1) for ones in combinations(range(bits), size)]
    return F.array(*map(F.lit, patterns)).cast("array<long>")


def _crowded_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a half with very many others.

    Each enters an index under all whole fingerprints within ``max_bits / 2`` bits of it, so that two within
    ``max_bits`` share an entry. All of an entry are that near each other, and a chain through them is enough.
    """
    flips = "concat(array(key), transform(sequence(0, 63), bit -> key ^ shiftleft(1L, bit)))"
    keys = crowded.select("fingerprint", F.col("fingerprint").alias("key"))
    for _ in range(max_bits // 2):
        keys = keys.select("fingerprint", F.explode(F.expr(flips)).alias("key"))
    if max_bits > 2:
        keys = keys.distinct()
    return keys.selectExpr("fingerprint", "lag(fingerprint) OVER (PARTITION BY key ORDER BY fingerprint) AS other").where("other IS NOT NULL")


def fingerprint_links(distinct: DataFrame, scratch: Scratch, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links that join all distinct fingerprints within ``max_bits`` (an even number) of each other.

    Two tables hold every fingerprint, one under its upper 32 bits and one under its lower. Of two fingerprints
    within ``max_bits``, either the upper halves differ in at most half as many bits, or the lower halves in fewer
    than that. So each fingerprint looks up all values within these distances of its own halves, and what it
    finds is compared in full. Halves shared by more than ``crowd`` fingerprints are not compared one by one:
    those that meet there go to a finer index (see ``_crowded_links``).
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    upper = F.shiftrightunsigned("fingerprint", 32)
    lower = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)).bitwiseOR(F.lit(1 << 32))  # one more bit tells the tables apart
    table = distinct.select(F.explode(F.array(upper, lower)).alias("key"), F.col("fingerprint").alias("other"))
    crowds = scratch.keep(table.groupBy("key").count().where(F.col("count") > crowd).select("key"), "crowds")
    entries = table.join(crowds, "key", "left_anti").union(crowds.select("key", F.lit(None).cast("long")))
    balls = ((upper, max_bits // 2), (lower, max_bits // 2 - 1))
    near = F.concat(*(F.transform(_ball(32, radius), lambda flips: half.bitwiseXOR(flips)) for half, radius in balls))
    # Spark judges the size of lookups by the fingerprints they come from, some thirty times fewer, and would send them to all as one table.
    lookups = distinct.select("fingerprint", F.explode(near).alias("key")).hint("merge")
    met = lookups.join(entries, "key")
    bits = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    met = met.where(F.col("other").isNull() | bits.between(1, max_bits)).select("fingerprint", "other").distinct()
    met = scratch.keep(met, "met")
    return met.where("other IS NOT NULL").union(_crowded_links(met.where("other IS NULL"), max_bits))


def near_duplicate_groups(
    docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id, fingerprint, component_id`` for every row; ``component_id`` is the smallest id
    reachable (NULL ids are passed over, and form a group of their own only where no other id is
    in it). Empty and NULL texts have fingerprint 0 and are linked like any other. Repeated rows
    stay repeated. An empty table gives an empty result.
    """
    rows = scratch.keep(fingerprints(docs, doc_id, text, words), "fingerprints")
    distinct = scratch.keep(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    members = connected_components(fingerprint_links(distinct, scratch, max_bits), scratch)
    members = distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = scratch.keep(members.join(firsts, "component").select("fingerprint", "component_id"), "groups")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all its columns."""
    groups = near_duplicate_groups(docs, scratch, doc_id, text, words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs[doc_id].eqNullSafe(kept["kept_id"]), "left_semi")
