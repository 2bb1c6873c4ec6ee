"""The tree that conversations form when equal beginnings are told once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcube.llm.running import with_running_starts
from tourcube.llm.scratch import Scratch

IDS_AT_ONCE = 10_000
HALF = 1 << 45


def _digest(*of: str) -> Column:
    """90 bits that stand for one turn at its depth. Sums of them, over up to a billion turns, stand for beginnings."""
    halves = (F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(HALF)).cast("decimal(38,0)") for seed in (1, 2))
    return (next(halves) * F.lit(HALF) + next(halves)).cast("decimal(28,0)")


def conversation_beginnings(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """``conv_id, depth, digest, parent, bytes, before`` for each turn of the table ``conv_id, turn, role, text``.

    ``digest`` stands for the conversation up to this turn and ``parent`` for it up to the turn before; ``before``
    counts the bytes of the earlier texts. Both come from running sums over ranges of turns, so
    a conversation that holds a third of all turns is spread like the others.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    rows = rows.select("conv_id", "turn", F.xxhash64("role", "text").alias("said"), F.xxhash64("text", "role").alias("also_said"),
                       F.octet_length("text").cast("long").alias("bytes"), F.lit(1).alias("one"))
    order = ["turn", "said", "also_said"]
    rows = with_running_starts(rows, scratch, "turns", ["conv_id"], order, {"depth": "one", "before": "bytes"})
    rows = rows.select("conv_id", (F.col("depth") + 1).alias("depth"), "bytes", "before", _digest("depth", "said", "also_said").alias("own"))
    rows = with_running_starts(rows, scratch, "beginnings", ["conv_id"], ["depth"], {"parent": "own"})
    return rows.select("conv_id", "depth", (F.col("parent") + F.col("own")).cast("decimal(38,0)").alias("digest"),
                       F.col("parent").cast("decimal(38,0)").alias("parent"), "bytes", "before")


def end_lists(members: DataFrame, scratch: Scratch) -> DataFrame:
    """``digest, ends_sha256``: the SHA-256 of each digest's ``conv_id``, in order, joined by commas.

    The ids are sorted in ranges, which join them to pieces of up to 10,000; the pieces of one list
    then stream through a task in order, so even a list of most conversations takes no memory.
    """
    ranges = members.repartitionByRange("digest", "conv_id").sortWithinPartitions("digest", "conv_id")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, ids = batch["digest"].to_pylist(), batch["conv_id"].to_pylist()
            begins = [i for i in range(len(ids)) if not i or digests[i] != digests[i - 1] or i % IDS_AT_ONCE == 0]
            pieces = [",".join(map(str, ids[a:b])) for a, b in zip(begins, [*begins[1:], len(ids)])]
            yield pa.record_batch({"digest": batch["digest"].take(pa.array(begins, pa.int64())), "first": pa.array([ids[i] for i in begins], pa.int64()), "ids": pa.array(pieces, pa.string())})

    def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            for digest, ids in zip(batch["digest"].to_pylist(), batch["ids"].to_pylist()):
                if digest == now:
                    sha.update(b",")
                else:
                    done.append((now, sha.hexdigest()))
                    now, sha = digest, hashlib.sha256()
                sha.update(ids.encode())
            yield _lists([d for d in done if d[0] is not None])
        yield _lists([(now, sha.hexdigest())] if now is not None else [])

    def _lists(done: list) -> pa.RecordBatch:
        return pa.record_batch({"digest": pa.array([d for d, _ in done], pa.decimal128(38, 0)), "ends_sha256": pa.array([h for _, h in done], pa.string())})

    pieces = scratch.keep(ranges.mapInArrow(join, "digest decimal(38,0), first long, ids string"), "id-lists")
    lists = pieces.repartition("digest").sortWithinPartitions("digest", "first")
    return lists.mapInArrow(hash_lists, "digest decimal(38,0), ends_sha256 string")


def conversation_tree(turns: DataFrame, scratch: Scratch, conversations: DataFrame | None = None) -> DataFrame:
    """Tell equal beginnings of conversations once: a row for each distinct beginning, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; turns are put in order of ``turn``, NULL first, and repeated ones in
    an order that depends on what they say only. NULL roles and texts are empty; turns without a ``conv_id`` belong to no conversation and are
    left out. ``conversations`` may list further ids in ``conv_id``: those without turns.

    Equal conversations are collapsed into one sequence with their number and the list of their ids. A sequence that
    is no proper beginning of another is a leaf. Every sequence then adds its weight to all its beginnings.

    Returns ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (over the subtree, the bytes of each last text times the conversations that needn't
    repeat it) and ``ends_sha256``, which tells what conversations end here. No conversation, no rows.
    """
    none = F.lit(0).cast("decimal(38,0)")
    beginnings = scratch.keep(conversation_beginnings(turns, scratch), "beginnings-by-turn")
    whole = beginnings.groupBy("conv_id").agg(F.max("depth").alias("length"), F.max_by("digest", "depth").alias("digest"), F.sum("bytes").alias("total"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(whole, "conv_id", "left_anti")
        whole = whole.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("length"), none.alias("digest"), F.lit(0).cast("long").alias("total")))
    whole = scratch.keep(whole, "conversations")
    # Equal conversations are one sequence, named by the smallest id.
    sequences = whole.groupBy("digest").agg(F.min("conv_id").alias("sequence"), F.count("*").alias("weight"), F.first("length").alias("length"), F.first("total").alias("total"))
    sequences = scratch.keep(sequences, "sequences")
    paths = beginnings.join(sequences.drop("digest"), F.col("conv_id") == F.col("sequence")).drop("conv_id")
    roots = sequences.select(F.lit(0).cast("long").alias("depth"), none.alias("digest"), F.lit(None).cast("decimal(38,0)").alias("parent"),
                             F.lit(0).cast("long").alias("bytes"), F.lit(0).cast("long").alias("before"), "sequence", "weight", "length", "total")
    paths = scratch.keep(paths.unionByName(roots), "paths")
    inner = paths.where("depth < length").select("digest").distinct()
    leaves = sequences.join(inner, "digest", "left_anti").select(F.col("sequence").alias("leaf"))
    # Each beginning is told by the smallest sequence that has it; a sequence tells the end of its path from some depth on.
    told = paths.groupBy("digest").agg(F.min(F.struct("sequence", "depth", "before")).alias("by"))
    told = told.groupBy(F.col("by.sequence").alias("teller")).agg(F.min("by.depth").alias("tells_from"), F.min("by.before").alias("told_before"))
    marks = sequences.select("sequence").join(told, F.col("sequence") == F.col("teller"), "left").join(leaves, F.col("sequence") == F.col("leaf"), "left")
    marks = scratch.keep(marks.selectExpr("sequence AS of", "tells_from", "told_before", "leaf IS NOT NULL AS is_leaf"), "marks")
    told_bytes = F.col("total") - F.greatest("before", F.coalesce("told_before", "total"))
    nodes = paths.join(marks, F.col("sequence") == F.col("of")).groupBy("digest").agg(
        F.min("sequence").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.sum("weight").alias("n_convs"),
        F.count_if((F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= F.col("tells_from"))).alias("n_children"),
        F.count_if("is_leaf").alias("n_leaves"), F.sum(F.col("weight") * (F.col("total") - F.col("before")) - told_bytes).alias("saved_tokens"),
    )
    nodes = scratch.keep(nodes, "nodes")
    ends = end_lists(whole.select("digest", "conv_id"), scratch)
    parents = nodes.select(F.col("digest").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(parents, F.col("parent") == F.col("above"), "left").join(ends, "digest", "left")
    nobody = hashlib.sha256().hexdigest()
    return tree.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))
