"""Near-duplicate embeddings by graphs over shards of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcube.llm.components import connected_components
from tourcube.llm.scratch import Scratch
from tourcube.llm.vector_graph import VectorGraph

SHARDS, SHARD_BYTES, QUERY_BYTES, COMPARED = 4, 1 << 28, 1 << 26, 1 << 25
BEAM, AT_ONCE, AUDITED, RECALL = 32, 512, 1000, 0.99
GRAPH = "dims int, shard int, beam int, ids binary, copies binary, vectors binary, sizes array<long>, links binary"


def encoded(rows: DataFrame) -> DataFrame:
    """``vec_id, dims, unit``: the vector of length one in double precision, NULL where it has no direction."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = []
            for vector in batch.pop("embedding"):
                v = np.array([np.nan] if vector is None else vector, np.float64)
                scale = np.abs(v).max(initial=0)
                good = 0 < scale < np.inf
                v = v / scale if good else v
                units.append((v / np.sqrt(v @ v)).tobytes() if good else None)
            yield batch.assign(dims=[len(u) // 8 if u else 0 for u in units], unit=units)

    return rows.mapInPandas(work, "vec_id long, dims int, unit binary")


def _matrix(parts: list[bytes] | pd.Series, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(parts), np.float64).reshape(-1, dims)


def _all_near(queries: np.ndarray, rows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and row with a cosine of ``least`` or more, by comparing all, some queries at a time."""
    step = max(1, COMPARED // len(rows))
    found = [np.nonzero(queries[at : at + step] @ rows.T >= least) for at in range(0, len(queries), step)]
    return np.concatenate([of + n * step for n, (of, _) in enumerate(found)]), np.concatenate([row for _, row in found])


def audited_beam(graph: VectorGraph, least: float) -> int:
    """The beam with which searches find 99 % of the rows at a cosine of ``least`` or a little more.

    Asked are up to 1,000 rows of the graph, each turned away at random until it is just near enough to where it
    was: the hardest pairs to find, and there are always enough of them. A row never counts as its own partner.
    """
    rows = graph.vectors[:-1]
    picked = rows[np.linspace(0, len(rows) - 1, min(AUDITED, len(rows))).astype(int)]
    side = np.random.default_rng(len(rows)).normal(size=picked.shape).astype(np.float32)
    side -= (side * picked).sum(1, keepdims=True) * picked
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-6)
    cosine = min(1.0, least + 0.005)
    turned = (cosine * picked + np.sqrt(1 - cosine**2) * side).astype(np.float32)
    true, beam = np.bincount(_all_near(turned, rows, least)[0], minlength=len(turned)), BEAM
    while beam * 4 < len(rows):
        found = np.concatenate([(graph.search(part, beam)[1] >= least).sum(1) for part in np.array_split(turned, -(-len(turned) // AT_ONCE))])
        fits = true < beam  # the others look again with a wider beam in any case
        if np.minimum(found, true)[fits].sum() >= RECALL * true[fits].sum():
            break
        beam *= 2
    return beam


def build_graph(least: float):
    """Links the vectors of a shard to a graph and finds the beam that searches in it need."""

    def work(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("order")
        dims, vectors = int(shard["dims"].iloc[0]), b"".join(shard["unit"])
        graph = VectorGraph(_matrix([vectors], dims).astype(np.float32))
        links = b"".join(level.astype(np.int32).tobytes() for level in graph.levels)
        row = (
            dims, shard["shard"].iloc[0], audited_beam(graph, least), shard["vec_id"].to_numpy().tobytes(), shard["copies"].to_numpy().tobytes(), vectors,
            [len(x) for x in graph.levels], links,
        )
        return pd.DataFrame([row], columns=["dims", "shard", "beam", "ids", "copies", "vectors", "sizes", "links"])

    return work


def _levels(sizes: np.ndarray, links: bytes) -> list[np.ndarray]:
    flat = np.frombuffer(links, np.int32).astype(np.int64).reshape(sum(sizes), -1)
    return np.split(flat, np.cumsum(sizes)[:-1])


def find_near(graph: VectorGraph, exact: np.ndarray, queries: np.ndarray, least: float, beam: int = BEAM) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of query and row with a cosine of ``least`` or more, checked in double precision.

    A query whose whole beam is that near looks again with a beam twice as wide, and at last at every row.
    """
    nearly, rough = least - 1e-5, queries.astype(np.float32)
    for start in range(0, len(queries), AT_ONCE):
        todo, width = np.arange(start, min(start + AT_ONCE, len(queries))), beam
        while len(todo):
            if width * 4 >= len(exact):
                of, row = _all_near(rough[todo], graph.vectors[:-1], nearly)
                again = np.zeros(len(todo), bool)
            else:
                rows, sims = graph.search(rough[todo], width)
                again = (sims >= nearly).all(1)
                of, at = np.nonzero((sims >= nearly) & ~again[:, None])
                row = rows[of, at]
            for part in range(0, len(of), 2**18):
                q, r = todo[of[part : part + 2**18]], row[part : part + 2**18]
                good = np.einsum("ij,ij->i", queries[q], exact[r]) >= least
                yield q[good], r[good]
            todo, width = todo[again], width * 2


def search_shard(least: float):
    """Counts each query's links to one shard, and names a common root for all that they join."""

    def work(queries: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
        columns = ["vec_id", "links", "root"]
        if not len(queries) or not len(graphs):
            return pd.DataFrame([], columns=columns).astype("int64")
        graph, dims = graphs.iloc[0], int(graphs["dims"].iloc[0])
        exact, ids, copies = _matrix([graph["vectors"]], dims), np.frombuffer(graph["ids"], np.int64), np.frombuffer(graph["copies"], np.int64)
        index = VectorGraph(exact, _levels(graph["sizes"], graph["links"]))
        own = queries["vec_id"].to_numpy()
        links, roots = np.zeros(len(own), np.int64), {}

        def root(node: int) -> int:
            while (up := roots.get(node, node)) != node:
                roots[node] = roots.get(up, up)
                node = up
            return node

        for q, r in find_near(index, exact, _matrix(queries["unit"], dims), least, int(graph["beam"])):
            other = own[q] != ids[r]
            q, r = q[other], r[other]
            np.add.at(links, q, copies[r])
            for a, b in zip(own[q].tolist(), ids[r].tolist()):
                a, b = root(a), root(b)
                roots[max(a, b)] = min(a, b)
        joined = [(node, 0, root(node)) for node in roots]
        return pd.concat([pd.DataFrame({"vec_id": own, "links": links, "root": own}), pd.DataFrame(joined, columns=columns, dtype="int64")])

    return work


def near_duplicate_vectors(vectors: DataFrame, scratch: Scratch, vec_id: str = "vec_id", embedding: str = "embedding", least: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more and group what the links join.

    Returns ``vec_id, n_links, component_id, kept``. Vectors that are NULL, zero, or hold NULL or
    non-finite components have no links, nor do vectors of different length. Equal vectors enter the
    graphs once, with their number. Rows that share an id count as separate vectors of that id.

    The distinct vectors are dealt at random to shards, each with a graph of its own; all vectors query
    all shards, in blocks. Shards grow with the table until their vectors take 256 MB, then their number does.
    """
    rows = scratch.keep(encoded(vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))), "units")
    classes = rows.where("unit IS NOT NULL").groupBy("unit", "dims").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = scratch.keep(classes.where("vec_id IS NOT NULL").withColumn("order", F.xxhash64("unit")), "classes")
    size = classes.agg(F.sum(F.col("dims").cast("long") * 8)).first()[0] or 0
    shards, blocks = max(SHARDS, -(-size // SHARD_BYTES)), max(1, -(-size // QUERY_BYTES))
    dealt = classes.withColumn("shard", F.pmod("order", F.lit(shards)).cast("int"))
    graphs = scratch.keep(dealt.groupBy("dims", "shard").applyInPandas(build_graph(least), GRAPH), "graphs")
    block = F.pmod(F.shiftright("order", 20), F.lit(blocks)).cast("int").alias("block")
    queries = classes.select("dims", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), block, "vec_id", "unit")
    targets = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["dims", "shard", "block"]
    found = queries.groupBy(*keys).cogroup(targets.groupBy(*keys)).applyInPandas(search_shard(least), "vec_id long, links long, root long")
    found = scratch.keep(found, "found")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    members = connected_components(found.where("vec_id != root").select("vec_id", "root"), scratch)
    linked = classes.select("unit", "vec_id", "copies").join(links, "vec_id").join(members, F.col("vec_id") == F.col("node"), "left")
    linked = scratch.keep(
        linked.select(F.col("unit").alias("class"), (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")),
        "linked",
    )
    result = rows.join(linked, F.col("unit") == F.col("class"), "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
