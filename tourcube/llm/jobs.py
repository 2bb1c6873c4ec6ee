"""The operators applied to a folder of tables: ``job(spark, folder) -> DataFrame``.

``documents`` holds texts with their id, declared language and source; ``embeddings`` holds vectors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.llm import embedding_dedup, exact_dedup, language, line_dedup, mixing, packing, quality_rules, secrets, simhash, token_files, token_store, word_runs
from tourcube.llm.scratch import Scratch
from tourcube.queries.tables import read_table


def token_counts(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Tokens of each document, counted in flat token files by their end marks."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_files.count_tokens(read_table(spark, folder, "documents"), Scratch(spark, "token-counts").path("tokens"), ranks)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 words, equal texts and equal sources apart."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_texts(docs, Scratch(spark, "packing"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, by kind, with a digest of the places.

    The table arrives twice: at first about half of it, dealt by hash, then all of it. The second scan reads
    from the ledger what the first has found, and scans the texts that are new.
    """
    docs = read_table(spark, folder, "documents")
    scratch = Scratch(spark, "secrets")
    ledger = scratch.path("ledger")
    secrets.scan_secrets(docs.where("xxhash64(doc_id) > 0"), Scratch(spark, "secrets-before"), ledger)
    found = secrets.scan_secrets(docs, scratch, ledger)
    counts = [secrets.count_kind(F.col("spans"), i).cast("long").alias(f"n_{r.kind}") for i, r in enumerate(secrets.RULES)]
    text = secrets.spans_text(F.col("spans"))
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, and whether it has one."""
    docs = read_table(spark, folder, "documents")
    return language.identify_languages(docs, Scratch(spark, "languages"), language.train(docs)).drop("row_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.Mix(read_table(spark, folder, "documents"), Scratch(spark, "mix")).taken()


def stored_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to a store, read them back, and give their places and checksums."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = Scratch(spark, "tokens").path("store")
    token_store.write_store(read_table(spark, folder, "documents"), path, tokenizer)
    return token_store.read_store(spark, path, fields="start, n_tokens, ids_crc32")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are equal but for white space, the table taken as two deliveries dealt by hash."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("delivery", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    return exact_dedup.exact_duplicates(docs, Scratch(spark, "exact"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more, and the groups they form."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"), Scratch(spark, "vectors"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), Scratch(spark, "simhash"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that more than four in a thousand of their source's documents share."""
    docs = line_dedup.drop_boilerplate_lines(read_table(spark, folder, "documents"), Scratch(spark, "lines"))
    return docs.select("doc_id", "text", "dropped_lines")


def repeated_passages_of(docs: DataFrame) -> DataFrame:
    """How many passages of each text repeat themselves over and over, the longest, and digests of all and of what else there is."""
    found = word_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * longest.length div longest.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "longest.*", exponent, "runs_sha256", "collapsed_sha256")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What each document measures, whether it is too short or repetitive, and whether it passes all quality rules."""
    judged = quality_rules.judge_texts(read_table(spark, folder, "documents"))
    base_failed = F.arrays_overlap("failed", F.array(F.lit("short"), F.lit("repetitive")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, base_failed.alias("base_failed"), "kept", "failed")
