"""Token files whose documents keep their names whatever order Spark writes the files in."""

import os

import pytest

from tourcube.llm import token_files
from tourcube.llm.scratch import Scratch

RANKS = "byte_bpe_50k.tiktoken"


@pytest.fixture
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def test_names_stay_with_their_texts_when_the_writer_spills(spark, ranks, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 400)
    rows = [(i, " a" * (i % 23)) for i in range(3000)]
    encoder = token_files.load_ranks(ranks)
    settings, limit = spark._jvm.org.apache.spark.SparkEnv.get().conf(), "spark.shuffle.spill.numElementsForceSpillThreshold"
    settings.set(limit, "2")  # every sort spills after two rows
    try:
        docs = spark.createDataFrame(rows, "doc_id int, text string").coalesce(2)
        got = token_files.count_tokens(docs, Scratch(spark, "test").path("tokens"), ranks)
    finally:
        settings.remove(limit)
    assert sorted((r["doc_id"], r["n_tokens"]) for r in got.collect()) == [(i, len(encoder.encode(text))) for i, text in rows]


def test_text_ids_with_line_breaks_and_null(spark, ranks):
    ids = [None, "", "null", 'a\nb"', "é\\"]
    docs = spark.createDataFrame([(i, " a" * n) for n, i in enumerate(ids)], "doc_id string, text string").coalesce(1)
    got = token_files.count_tokens(docs, Scratch(spark, "test").path("tokens"), ranks).orderBy("position").collect()
    assert [r["doc_id"] for r in got] == ids


def test_lost_names_are_an_error(spark, ranks, monkeypatch):
    whole = token_files.find_documents
    monkeypatch.setattr(token_files, "find_documents", lambda files: whole(files).where("position != 1"))
    docs = spark.createDataFrame([(i, "a") for i in range(3)], "doc_id int, text string").coalesce(1)
    with pytest.raises(Exception, match="names and documents differ"):
        token_files.count_tokens(docs, Scratch(spark, "test").path("tokens"), ranks).collect()
