"""Packing documents into training sequences of fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcube.llm.scratch import Scratch

GROUP_PIECES = 4096


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, largest first, so that no bin holds a source or a cluster twice.

    Open bins are ordered by the room they have left. The search starts at the tightest bin that a piece
    fits in and goes on to the next until the bin's bitmaps have neither the piece's source nor its
    duplicate cluster; a piece that no bin can take opens a new one.
    """
    order = np.argsort(-sizes, kind="stable")
    source_bits = [1 << int(i) for i in np.unique(sources, return_inverse=True)[1]]
    _, number, count = np.unique(clusters, return_inverse=True, return_counts=True)
    repeated = np.cumsum(count > 1)  # a cluster of one piece needs no bit
    cluster_bits = [1 << int(repeated[i] - 1) if count[i] > 1 else 0 for i in number]
    bins, offsets, smallest = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), int(sizes.min(initial=capacity))
    rooms: list[tuple[int, int]] = []
    in_sources: list[int] = []
    in_clusters: list[int] = []
    for i in order:
        size, source, cluster = int(sizes[i]), source_bits[i], cluster_bits[i]
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (in_sources[rooms[at][1]] & source or in_clusters[rooms[at][1]] & cluster):
            at += 1
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen = capacity, len(in_sources)
            in_sources.append(0)
            in_clusters.append(0)
        in_sources[chosen] |= source
        in_clusters[chosen] |= cluster
        bins[i], offsets[i] = chosen, capacity - room
        if room - size >= smallest:
            insort(rooms, (room - size, chosen))
    return bins, offsets


def pack(docs: DataFrame, scratch: Scratch, doc_id: str, size: str, source: str, cluster: str, capacity: int = 2048) -> DataFrame:
    """Deal every document to sequences of ``capacity`` tokens.

    ``size`` holds a document's length, ``cluster`` a key that duplicates share (NULL: no duplicates).
    Documents longer than a sequence are cut into pieces. No sequence holds two pieces of one source or
    of one cluster; NULL is a source like any other. Returns a row for each piece: ``doc_id, first``
    (where the piece starts in the document), ``length, sequence_id, offset`` (where it starts in the
    sequence). Documents of size 0 or NULL have one row without a sequence.

    Pieces are dealt at random to groups of about 4,096, each packed in one task; a group that large
    fills its sequences about as well as all pieces together would.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.xxhash64(F.col(source), F.col(source).isNull()), F.lit(0)).alias("source"),
        F.coalesce(F.col(cluster).cast("long"), F.xxhash64(F.monotonically_increasing_id())).alias("cluster"),
    )
    firsts = F.expr(f"explode(sequence(0L, greatest(size - 1, 0L), {capacity}L))")
    pieces = rows.select("*", firsts.alias("first")).withColumn("length", F.expr(f"least(size - first, {capacity}L)"))
    pieces = scratch.keep(pieces.drop("size").withColumn("dealt", F.rand(11)), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def work(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group["group_no"].iloc[0])
        bins, group["offset"] = best_fit(*(group[c].to_numpy() for c in ("length", "source", "cluster")), capacity)
        group["sequence_id"] = number * 2**20 + bins
        return group[["doc_id", "first", "length", "sequence_id", "offset"]]

    kind = pieces.schema["doc_id"].dataType.simpleString()
    dealt = pieces.where("length > 0").withColumn("group_no", F.floor(F.col("dealt") * groups))
    packed = dealt.groupBy("group_no").applyInPandas(work, f"doc_id {kind}, first long, length long, sequence_id long, offset long")
    empty = pieces.where("length = 0").selectExpr("doc_id", "first", "length", "CAST(NULL AS LONG)", "CAST(NULL AS LONG)")
    return packed.union(empty)


def pack_texts(docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", source: str = "source", capacity: int = 2048) -> DataFrame:
    """``pack`` for texts measured in words; texts that are equal but for case and white space are duplicates."""
    size = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    cluster = F.xxhash64(F.translate(F.lower(F.col(text)), " \t\n\x0b\x0c\r", ""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), size.alias("size"), F.col(source).alias("source"), cluster.alias("cluster"))
    return pack(rows, scratch, "doc_id", "size", "source", "cluster", capacity)
