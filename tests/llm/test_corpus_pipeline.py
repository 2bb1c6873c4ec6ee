"""All stages in a row, over real texts with odd ones planted among them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tourcube.llm.scratch import Scratch
from tourcube.queries.tables import read_table

FIRST_PLANTED = 10_000_000


def planted(docs):
    """Made-up rows: missing texts, copies of one text, a repeated row, and one text a thousand times as long."""
    one = docs.where("length(text) > 500 AND lang = 'en'").orderBy("doc_id").limit(1)
    again = [one.withColumn("doc_id", F.lit(FIRST_PLANTED + i).cast("long")) for i in range(4)]
    odd = [one.withColumn("doc_id", F.lit(FIRST_PLANTED + 10 + i).cast("long")).withColumn("text", F.lit(t).cast("string")) for i, t in enumerate((None, "", " \n"))]
    long = one.withColumn("doc_id", F.lit(FIRST_PLANTED + 20).cast("long")).withColumn("text", F.repeat(F.concat("text", F.lit("\n")), F.lit(1000)))
    blank = one.select(F.lit(FIRST_PLANTED + 30).cast("long").alias("doc_id"), *(F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema if f.name != "doc_id"))
    for more in (*again, again[0], *odd, long, blank):
        docs = docs.union(more.select(*docs.columns))
    return docs, one.first()["doc_id"]


def test_stages_keep_clean_documents_and_drop_copies(spark):
    source = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    docs, copied = planted(source)
    folder = Scratch(spark, "test").path("tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    current, kept, results = read_table(spark, folder, "documents"), {}, Scratch(spark, "test")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        current = results.keep(stage(spark, current, folder), str(number))
        kept[name] = {r[0] for r in current.select("doc_id").distinct().collect()}
        if name != "packing":
            assert current.columns == docs.columns
    clean = source.where("text IS NOT NULL AND lang IS NOT NULL").count()
    assert len(kept["language"]) > 0.95 * clean and kept["line dedup"] == kept["language"]
    assert not kept["language"] & {FIRST_PLANTED + i for i in (10, 11, 12, 30)}
    copies = {copied, *range(FIRST_PLANTED, FIRST_PLANTED + 4)}
    assert copies <= kept["language"] and len(kept["near dedup"] & copies) <= 1
    assert kept["packing"] == kept["mixing"] <= kept["near dedup"]
    assert current.groupBy("sequence_id").agg(F.sum("length").alias("words")).where("sequence_id IS NOT NULL AND words > 2048").count() == 0


def test_an_empty_table_gives_an_empty_result(spark):
    source = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    folder = Scratch(spark, "test").path("tables")
    source.where("false").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
