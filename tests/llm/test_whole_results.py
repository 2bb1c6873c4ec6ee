"""Whole results of operators against plain versions, on random rows made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tourcube.llm import exact_dedup, language, line_dedup, mixing, packing
from tourcube.llm.scratch import Scratch


@pytest.mark.parametrize("seed", range(6))
def test_each_piece_goes_to_the_tightest_bin_that_may_take_it(seed):
    rng = np.random.default_rng(seed)
    sizes, sources, clusters = rng.integers(1, 101, 400), rng.integers(0, 3 + 20 * (seed % 3), 400), rng.integers(0, 150, 400)
    bins: list[list[int]] = []
    expected = np.zeros(400, int)
    for i in np.argsort(-sizes, kind="stable"):
        fitting = []
        for number, inside in enumerate(bins):
            room = 100 - sum(sizes[j] for j in inside)
            if room >= sizes[i] and all(sources[j] != sources[i] and clusters[j] != clusters[i] for j in inside):
                fitting.append((room, number))
        expected[i] = min(fitting)[1] if fitting else len(bins)
        if not fitting:
            bins.append([])
        bins[expected[i]].append(i)
    assert packing.best_fit(sizes, sources, clusters, 100)[0].tolist() == expected.tolist()


def test_mix_takes_the_words_of_its_blocks(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(0, 200)), [None, "a", "b"][int(rng.integers(0, 3))]) for i in range(400)]
    mix = mixing.Mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), Scratch(spark, "test"))
    blocks = mix.blocks.collect()
    assert max(Counter((r["source_no"], r["block"], r["pass_no"]) for r in blocks).values()) == 1
    times, expected = Counter((r["source_no"], r["block"]) for r in blocks), Counter()
    for number, source in enumerate(["a", "b", None]):
        words = [i for i, text, s in rows if s == source for _ in text.split()]
        for place, doc in enumerate(words):
            expected[doc] += times[number, place // 64]
    assert {r["doc_id"]: r["taken"] for r in mix.taken().collect()} == {i: expected[i] for i, *_ in rows}


@pytest.mark.parametrize("ratio", [0.004, 0.05, 0.3])
def test_lines_go_by_their_share_of_the_pages(spark, ratio):
    """Lines drawn with very uneven chances, over sites of 1 to 600 pages, one of them without a name."""
    rng = np.random.default_rng(9)
    rows = []
    for site, pages in ((None, 80), ("a", 600), ("b", 1), ("c", 9)):
        for _ in range(pages):
            rows.append((len(rows), "\n".join(["", " line 0"][: int(rng.integers(0, 3))] + [f"line {n}" for n in rng.zipf(1.3, 6)]), site))
    pages = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate_lines(pages, Scratch(spark, "test"), ratio=ratio).collect()}
    texts = {s: {t for _, t, of in rows if of == s} for s in (None, "a", "b", "c")}
    found = {s: Counter(line for t in of for line in {x.strip() for x in t.split("\n")} - {""}) for s, of in texts.items()}
    dropped = 0
    for i, text, site in rows:
        kept = [x for x in text.split("\n") if not (found[site][x.strip()] >= 3 and found[site][x.strip()] / len(texts[site]) > ratio)]
        assert got[i] == "\n".join(kept)
        dropped += text != got[i]
    assert dropped > 50


def test_the_ratio_decides_on_sites_of_a_thousand_pages(spark):
    """Made-up pages: a notice on five pages in a thousand, and a remark on three."""
    notes = [F.when(F.col("doc_id") % 200 == 0, F.lit("Printed from the archive.")), F.when(F.col("doc_id") % 400 == 1, F.lit("It rained."))]
    pages = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    pages = pages.withColumn("text", F.concat_ws("\n", F.format_string("page %d", "doc_id"), *notes))
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate_lines(pages, Scratch(spark, "test")).collect()}
    assert got[200] == "page 200" and got[401] == "page 401\nIt rained."


def test_only_texts_that_may_match_are_compared(spark):
    rows = spark.range(20_000).select("id", F.lit("x").alias("text")).union(spark.createDataFrame([(None, "y")], "id long, text string"))
    ids = rows.where("id % 100 = 7 OR id IS NULL").select("id")
    found = {r["id"] for r in exact_dedup.rows_with_ids(rows, ids).collect()}
    assert found >= {*range(7, 20_000, 100), None} and len(found) < 210


def test_texts_that_differ_behind_one_digest_are_an_error(spark, monkeypatch):
    """A digest of the first letter only stands in for a collision."""
    docs = spark.createDataFrame([(1, "ab", 0), (2, "ac", 1)], "doc_id long, text string, delivery int")
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda text, _: F.hex(F.substring(text, 1, 1)))
    with pytest.raises(ValueError, match="digest"):
        exact_dedup.exact_duplicates(docs, Scratch(spark, "test"))


def test_rows_without_a_delivery_came_first(spark):
    docs = spark.createDataFrame([(3, "a b", None), (2, "ab", 0), (1, "ab", 1), (4, "c", None)], "doc_id long, text string, delivery int")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.exact_duplicates(docs, Scratch(spark, "test")).collect()}
    assert got == {1: (3, 3), 2: (3, 3), 3: (3, 3), 4: (4, 1)}


def test_languages_of_pages_from_markup_address_and_text(spark):
    """A word that two languages share is told by what the markup or the address says; these addresses are made up."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    text = F.regexp_replace(F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>", " "), "<[^>]*>", " ")
    declared = F.regexp_extract("html", r"<html[^>]*\blang=[\"']?([A-Za-z]+)", 1)
    pages = pages.select("page_id", "url", text.alias("text"), F.when(declared != "", F.lower(declared)).alias("lang"))
    pages = pages.withColumn("host", F.expr("parse_url(url, 'HOST')"))
    model = language.train(pages)
    labels = {r[0]: r[1] for r in pages.select("page_id", "lang").collect()}
    first, second = [name for name, _ in Counter(v for v in labels.values() if v).most_common(2)]
    addressed = pages.withColumn("url", F.concat(F.lit("https://site."), F.when(F.col("lang") == first, "aa").when(F.col("lang") == second, "bb").otherwise("org"), F.lit("/x")))
    words = {w for r in pages.select("text").limit(50).collect() for w in r["text"].split()}
    scores = {w: dict(zip([*model.languages, language.UNKNOWN], model.scores(w))) for w in words}
    shared = [w for w, s in scores.items() if sorted(s, key=s.get)[-2:] in ([first, second], [second, first])]
    word = min(shared, key=lambda w: (abs(scores[w][first] - scores[w][second]), w))
    planted = [(-1, "https://other.aa/1", word, None, None), (-2, "http://other.bb:80/", word, None, None), (-3, None, word, first, None), (-4, None, word, second, None)]
    rows = addressed.union(spark.createDataFrame(planted, "page_id long, url string, text string, lang string, host string"))
    found = language.identify_languages(rows, Scratch(spark, "test"), model, "page_id", host="host", address="url").collect()
    found = {r["doc_id"]: r["language"] for r in found}
    assert [found[i] for i in (-1, -2, -3, -4)] == [first, second, first, second]
    right = [found[i] == label for i, label in labels.items() if label]
    assert len(right) > 100 and sum(right) / len(right) > 0.95
