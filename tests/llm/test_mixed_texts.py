"""What a mix takes of long texts, word by word, and how the ledger of secrets bears double scans. All texts are made up."""

import time
from collections import Counter

from pyspark.sql import functions as F

from tourcube.llm import mixing, secrets
from tourcube.llm.scratch import Scratch


def test_mixed_texts_are_the_words_taken(spark):
    rows = [(i, " ".join(f"{i}-{k}" for k in range(i * 13 % 301)), [None, "a", "b"][i % 3]) for i in range(60)] + [(7, None, "a"), (7, "x  y\n", "a")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").withColumn("size", F.lit("own"))
    got = mixing.mixed_documents(docs, Scratch(spark, "test"), block=8)
    assert got.columns == docs.columns and got.where("size != 'own'").count() == 0
    words = Counter(w for r in got.collect() for w in r["text"].split())
    taken = mixing.Mix(docs.where("doc_id != 7"), Scratch(spark, "test"), block=8).taken()
    assert set(words) <= {w for _, text, _ in rows for w in (text or "").split()} and max(words.values()) <= 2
    assert abs(sum(words.values()) - taken.agg(F.sum("taken")).first()[0]) < 1200


def test_time_grows_with_the_length_of_a_text(spark):
    def seconds(words: int) -> float:
        rows = spark.range(3).selectExpr("id AS doc_id", f"repeat('word ', {words}) AS text", "CAST(id AS string) AS source")
        mixed = mixing.mixed_documents(rows, Scratch(spark, "test"), block=1024, share=0.9)
        began = time.perf_counter()
        assert mixed.agg(F.sum(F.length("text"))).first()[0] > words
        return time.perf_counter() - began

    seconds(1000)
    assert seconds(400_000) < 10 * max(seconds(100_000), 0.5)


def test_texts_scanned_twice_at_once_count_once(spark):
    docs = spark.createDataFrame([(1, "token = abcdef123"), (2, "none"), (3, "token = abcdef123")], "doc_id int, text string")
    ledger = Scratch(spark, "test").path("ledger")
    secrets.scan_secrets(docs, Scratch(spark, "test"), ledger)
    other = Scratch(spark, "test").path("ledger")
    secrets.scan_secrets(docs, Scratch(spark, "test"), other)
    spark.read.parquet(other).write.mode("append").parquet(ledger)
    found = secrets.scan_secrets(docs, Scratch(spark, "test"), ledger).collect()
    assert {r["path"]: len(r["spans"]) for r in found} == {1: 1, 2: 0, 3: 1}
