"""Mixing sources of text to target weights by fixed-length blocks of words."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcube.llm.running import with_running_start
from tourcube.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
SHARD_BLOCKS, TASK_SHARDS = 4096, 256


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take of each source: ``share`` of all words, dealt by weight.

    No source gives more than ``most`` times its size; what it can't give goes to the others by weight.
    """
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    rest = {i for i, size in enumerate(sizes) if size}
    while rest:
        rate = left / sum(weights[i] for i in rest)
        full = {i for i in rest if weights[i] * rate > most * sizes[i]}
        for i in full or rest:
            targets[i] = most * sizes[i] if full else weights[i] * rate
        left -= sum(targets[i] for i in full)
        rest = rest - full if full else set()
    return targets


def draw_counts(expected: np.ndarray, shard: int, seed: int) -> np.ndarray:
    """Blocks that one output shard takes of each source.

    The whole parts of the expected counts are fixed; only the blocks that remain are drawn from a
    multinomial distribution, so that small sources also come near their targets.
    """
    whole = np.floor(expected)
    rest = expected - whole
    drawn = round((shard + 1) * rest.sum()) - round(shard * rest.sum())
    chances = rest / rest.sum() if rest.sum() else None
    return (whole + (np.random.default_rng([seed, shard]).multinomial(drawn, chances) if drawn else 0)).astype(np.int64)


def permuted(index: np.ndarray, size: int, key: Sequence[int]) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)``, chosen by ``key``, at the given indices.

    Four Feistel rounds over the next power of four; what falls outside the range goes round again.
    """
    half = max(1, math.ceil(math.log2(max(size, 2)) / 2))
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    keys = np.random.default_rng(list(key)).integers(1, 2**63, 4, dtype=np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = out >= size
    return out.astype(np.int64)


class Mix:
    """A mix of ``docs``: which words of which document it takes, and how often.

    Sources in code-point order, NULL last, have the ``weights``, repeating. The words of a source, its
    documents in id order, are cut into blocks of ``block`` words. Every output shard draws how many
    blocks it takes of each source; these slots run through a pseudorandom permutation of the source's
    blocks, and start another one when all blocks are taken, up to ``most`` times. The seed fixes
    the result.

    ``row_id`` names a column that is unique to each row (default: the id itself). NULL texts have no
    words. The number of sources must be small enough for a list, as each has a weight.
    """

    def __init__(
        self, docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, block: int = 64, seed: int = 7, row_id: str | None = None,
    ) -> None:
        self.scratch, self.block, spark = scratch, block, scratch.spark
        size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
        rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(row_id or doc_id).alias("row_id"), F.col(source).alias("source"), size.alias("size"))
        rows = scratch.keep(rows, "sizes")
        totals = sorted(((r[0], r[1]) for r in rows.groupBy("source").agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
        sizes = [n for _, n in totals]
        targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(totals))], share, most)
        numbers = spark.createDataFrame(
            [(s, i, n, float(t)) for i, ((s, n), t) in enumerate(zip(totals, targets))], "name string, source_no int, source_size long, target double"
        )
        rows = rows.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
        #: doc_id, row_id, size, source_no, source_size, target, start (of the document in its source)
        self.rows = scratch.keep(with_running_start(rows, scratch, "ranges", ["source_no"], ["doc_id", "row_id"], "size"), "rows")
        self.blocks = scratch.keep(self._blocks(sizes, targets, most, seed), "blocks")

    def _blocks(self, sizes: list[int], targets: list[float], most: int, seed: int) -> DataFrame:
        """``source_no, block, pass_no, shard`` for every block that the mix takes."""
        blocks = [-(-n // self.block) for n in sizes]
        wanted = np.array([t * b / n if n else 0 for n, t, b in zip(sizes, targets, blocks)])
        shards = max(1, math.ceil(wanted.sum() / SHARD_BLOCKS))

        def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for shard in batch["id"]:
                    counts = draw_counts(wanted / shards, shard, seed)
                    yield pd.DataFrame({"source_no": np.arange(len(counts)), "shard": shard, "slots": counts})

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    n = blocks[row.source_no]
                    slots = np.arange(row.start, min(row.start + row.slots, most * n))
                    for turn in np.unique(slots // n) if n else ():
                        order = permuted(slots[slots // n == turn] % n, n, (seed, row.source_no, turn))
                        yield pd.DataFrame({"source_no": row.source_no, "block": order, "pass_no": turn, "shard": row.shard})

        spark = self.scratch.spark
        draws = spark.range(shards).mapInPandas(draw, "source_no int, shard long, slots long")
        draws = with_running_start(draws, self.scratch, "draws", ["source_no"], ["shard"], "slots")
        # The draws are few and the blocks many, so Spark can't tell from the draws how many tasks it takes.
        tasks = max(min(shards, spark.sparkContext.defaultParallelism), shards // TASK_SHARDS)
        return draws.repartition(tasks, "shard", "source_no").mapInPandas(place, "source_no int, block long, pass_no int, shard long")

    def parts(self) -> DataFrame:
        """``row_id, pass_no, shard, first, length``: the words of each document that each taken block holds."""
        b = self.block
        spans = self.rows.where("size > 0").selectExpr(
            "row_id", "source_no", "start", "size", f"explode(sequence(start div {b}, (start + size - 1) div {b})) AS block"
        )
        spans = spans.selectExpr(
            "row_id", "source_no", "block", f"greatest(block * {b} - start, 0) AS first", f"least((block + 1) * {b} - start, size) AS end"
        )
        return spans.join(self.blocks, ["source_no", "block"]).selectExpr("row_id", "pass_no", "shard", "first", "end - first AS length")

    def taken(self) -> DataFrame:
        """Every document with ``size, source_size, target`` and ``taken``, the words the mix takes of it."""
        taken = self.parts().groupBy(F.col("row_id").alias("part_of")).agg(F.sum("length").alias("taken"))
        rows = self.rows.join(taken, F.col("row_id").eqNullSafe(F.col("part_of")), "left")
        return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents that a mix consists of, with the columns of ``docs``.

    A document comes once for each pass that takes any of its words. Taken whole, its text is unchanged;
    taken in part, the text is made of the taken words, in order, with the white space that follows them.
    """
    docs = scratch.keep(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row_id")), "documents")
    named = docs.select(F.col(f"doc.`{doc_id}`").alias("doc_id"), F.col(f"doc.`{text}`").alias("text"), F.col(f"doc.`{source}`").alias("source"), "row_id")
    mix = Mix(named, scratch, row_id="row_id", **options)
    parts = mix.parts().groupBy("row_id", "pass_no").agg(F.sum("length").alias("taken"), F.array_sort(F.collect_list(F.struct("first", "length"))).alias("parts"))
    parts = parts.join(mix.rows.select("row_id", "size"), "row_id")
    old = F.col(f"doc.`{text}`")
    words = F.regexp_extract_all(old, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))

    def taken_of(words: Column) -> Column:
        return F.array_join(F.transform("parts", lambda p: F.array_join(F.slice(words, (p["first"] + 1).cast("int"), p["length"].cast("int")), "")), "")

    # As an element of an array, the words are bound to a name: a text is split once, not once for each part.
    some = F.element_at(F.transform(F.array(words), taken_of), 1)
    new = F.when(F.col("taken") == F.col("size"), old).otherwise(some).alias(text)
    return docs.join(parts, "row_id").select(*(new if c == text else F.col(f"doc.`{c}`") for c in docs.schema["doc"].dataType.names))
