"""Finding the language of a text from the text, what its page declares, its address and its site."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcube.llm.sampling import sample_of_each
from tourcube.llm.scratch import Scratch

BUCKETS = 1 << 16
UNKNOWN = "und"
#: Neighbouring trigrams share letters, so each counts for a third of a witness.
TRIGRAM_WEIGHT = 1 / 3
PRIOR_DOCS = 10.0


def trigrams(text: str | None) -> np.ndarray:
    """Bucket numbers of the byte trigrams of a lower-case text between two spaces; none for a blank text."""
    raw = np.frombuffer(b" " + " ".join((text or "").lower().split()).encode("utf-8", "replace") + b" ", np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(0, np.uint32)
    return (((raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]) * np.uint32(2654435761)) >> np.uint32(16)


class TextModel:
    """Log-likelihoods of byte trigrams by language, and of text in no language: all trigrams alike."""

    def __init__(self, texts: list[str | None], labels: list[str]) -> None:
        self.languages = sorted(set(labels))
        counts = np.full((len(self.languages), BUCKETS), 0.05)
        for text, label in zip(texts, labels):
            np.add.at(counts[self.languages.index(label)], trigrams(text), 1)
        self.table = np.concatenate([np.log(counts / counts.sum(1, keepdims=True)), np.full((1, BUCKETS), -np.log(BUCKETS))]).T.astype(np.float32)

    def scores(self, text: str | None) -> list[float]:
        """The weighted log-likelihood of the whole text under each language, and under none."""
        found, total = trigrams(text), np.zeros(self.table.shape[1])
        for at in range(0, len(found), 1 << 16):
            total += self.table[found[at : at + (1 << 16)]].sum(0, dtype=np.float64)
        return (total * TRIGRAM_WEIGHT).tolist()


def train(labelled: DataFrame, text: str = "text", label: str = "lang", rows: int = 1000, characters: int = 4000) -> TextModel:
    """Fit the text model on about ``rows`` distinct texts of each label, chosen by hash, and ``characters`` of each.

    A label with fewer texts gives all it has, so every label is learnt, however rare it is in the table.
    """
    sample = labelled.select(F.left(F.col(text), F.lit(characters)).alias("text"), F.lower(F.col(label).cast("string")).alias("label"))
    sample = sample_of_each(sample.where("label IS NOT NULL AND trim(text) != ''"), "label", "text", rows).collect()
    return TextModel([r["text"] for r in sample], [r["label"] for r in sample])


def _posterior(scores: Column) -> Column:
    """Probabilities from log scores."""
    top = F.array_max(scores)
    weights = F.transform(scores, lambda s: F.exp(s - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda w: w / total)


def _evidence(rows: DataFrame, by: str, languages: int, smooth: float) -> DataFrame:
    """How much each value of ``by`` speaks for each language: log P(value | language), smoothed."""
    seen = rows.where(F.col(by).isNotNull()).select(by, F.posexplode("text_posterior").alias("language", "share"))
    counts = seen.groupBy(by, "language").agg(F.sum("share").alias("seen"))
    totals = counts.groupBy("language").agg(F.sum("seen").alias("total"), F.count("*").alias("kinds"))
    logs = counts.join(F.broadcast(totals), "language").select(by, "language", F.log((F.col("seen") + smooth) / (F.col("total") + smooth * F.col("kinds"))).alias("log"))
    return logs.groupBy(by).agg(F.transform(F.array_sort(F.collect_list(F.struct("language", "log"))), lambda s: s["log"]).alias(f"{by}_log"))


def _add(a: Column, b: Column) -> Column:
    return F.when(b.isNull(), a).otherwise(F.zip_with(a, b, lambda x, y: x + y))


def identify_languages(
    docs: DataFrame, scratch: Scratch, model: TextModel, doc_id: str = "doc_id", text: str = "text",
    declared: str | None = "lang", host: str | None = "source", address: str | None = None, least: float = 0.5,
) -> DataFrame:
    """Find each row's language by Bayes' rule from four kinds of evidence.

    The likelihood of the whole text; the language that the page's markup declares; the last label of the
    host in its ``address``; and how frequent each language is on its host, smoothed with the frequency
    over all hosts. What a declaration or a suffix is worth is counted over all rows, by what the texts
    under it say. Missing evidence (NULL, or no such column) says nothing.

    Returns a row for each row: ``row_id, doc_id, language, probability, kept``. A row is rejected when its
    text reads like no language (``und``), has no letters to judge by (blank or NULL), or no language reaches
    the probability ``least``. ``row_id`` tells repeated rows apart.
    """
    none = F.lit(None).cast("string")
    suffix = F.regexp_extract(F.lower(F.col(address)), r"^(?:[a-z][a-z0-9+.-]*://)?[^/?#:]*\.([a-z]+)(?:[:/?#]|$)", 1) if address else none
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), (F.lower(F.col(declared)) if declared else none).alias("declared"),
        (F.col(host).cast("string") if host else none).alias("host"), F.when(suffix != "", suffix).alias("suffix"),
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text")
            yield batch.assign(blank=[not (t or "").strip() for t in texts], scores=[model.scores(t) for t in texts])

    columns = f"doc_id {id_type}, declared string, host string, suffix string, blank boolean, scores array<double>"
    rows = rows.mapInPandas(work, columns).withColumn("text_posterior", _posterior(F.col("scores")))
    rows = scratch.keep(rows.withColumn("row_id", F.monotonically_increasing_id()), "texts")
    judged, count = rows.where("NOT blank"), len(model.languages) + 1
    shares = judged.select("host", F.posexplode("text_posterior").alias("language", "share"))
    overall = {r[0]: r[1] + 1 for r in shares.groupBy("language").agg(F.sum("share")).collect()}
    overall = [overall.get(i, 1.0) for i in range(count)]
    prior = F.array(*(F.lit(n / sum(overall)) for n in overall))
    by_host = shares.where("host IS NOT NULL").groupBy("host", "language").agg(F.sum("share").alias("seen"))
    by_host = by_host.groupBy("host").agg(F.transform(F.array_sort(F.collect_list(F.struct("language", "seen"))), lambda s: s["seen"]).alias("seen"))
    pages = F.aggregate("seen", F.lit(0.0), lambda a, b: a + b)
    by_host = by_host.select("host", F.zip_with("seen", prior, lambda n, p: F.log((n + PRIOR_DOCS * p) / (pages + PRIOR_DOCS))).alias("host_log"))
    for table, by in ((by_host, "host"), (_evidence(judged, "declared", count, 1.0), "declared"), (_evidence(judged, "suffix", count, 1.0), "suffix")):
        rows = rows.join(scratch.keep(table, f"by-{by}"), by, "left")
    scores = _add(_add(F.col("scores"), F.coalesce("host_log", F.transform(prior, lambda p: F.log(p)))), F.col("declared_log"))
    rows = rows.withColumn("posterior", _posterior(_add(scores, F.col("suffix_log"))))
    probability = F.array_max("posterior")
    names = F.array(*(F.lit(n) for n in [*model.languages, UNKNOWN]))
    language = F.when(F.col("blank"), UNKNOWN).otherwise(F.get(names, F.array_position("posterior", probability).cast("int") - 1))
    rows = rows.select("row_id", "doc_id", language.alias("language"), F.when(F.col("blank"), 0.0).otherwise(probability).alias("probability"))
    return rows.withColumn("kept", (F.col("language") != UNKNOWN) & (F.col("probability") >= least))


def keep_known_languages(docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", **evidence) -> DataFrame:
    """Drop the documents whose language can't be told, with a text model fitted on the declared languages.

    All columns stay. Rows that share an id go only if all of them are rejected.
    """
    model = train(docs, text, evidence.get("declared", "lang"))
    found = identify_languages(docs, scratch, model, doc_id, text, **evidence)
    rejected = found.groupBy(F.col("doc_id").alias("rejected_id")).agg(F.max("kept").alias("kept")).where("NOT kept").select("rejected_id")
    rejected = scratch.keep(rejected, "rejected")
    return docs.join(rejected, docs[doc_id].eqNullSafe(rejected["rejected_id"]), "left_anti")
