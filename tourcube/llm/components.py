"""Connected components of a graph whose nodes and links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcube.llm.scratch import Scratch


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every linked node: rows ``node, component``, the smallest node reachable.

    ``links`` has two integer columns, in any direction, repeats allowed; links with a NULL end and
    links of a node with itself say nothing. Every round hangs each node's larger neighbours, then
    its smaller ones, on the smallest node in sight, until the links form stars. The number of rounds
    grows with the logarithm of the longest chain; no round holds a node's neighbours together.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct()
    stars, before, turn = scratch.keep(stars, "links-0"), None, 0
    while (state := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before, turn = state, turn + 1
        if state[0] == 0:
            break
        both = stars.union(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        centre = _least(both).withColumn("least", F.least("high", "least"))
        larger = both.join(centre, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        larger = scratch.keep(larger.distinct(), f"larger-{turn}")
        centre = _least(larger)
        smaller = larger.join(centre, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = scratch.keep(smaller.union(centre).distinct(), f"links-{turn}")
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
