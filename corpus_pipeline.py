"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents that the stage before it kept, and the folder
of tables. ``run`` stores the result of each stage, so a lost executor never sends the work back further
than the stage it was on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tourcube.llm import language, line_dedup, mixing, packing, simhash
from tourcube.llm.scratch import Scratch
from tourcube.queries.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language."""
    return language.keep_known_languages(docs, Scratch(spark, "corpus-language"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on many of its documents."""
    return line_dedup.drop_boilerplate_lines(docs, Scratch(spark, "corpus-lines")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, Scratch(spark, "corpus-copies"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take of each source what its weight asks for."""
    return mixing.mixed_documents(docs, Scratch(spark, "corpus-mix"), block=1024)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_texts(docs, Scratch(spark, "corpus-packing"))


STAGES = [
    ("language", known_languages),
    ("line dedup", without_boilerplate),
    ("near dedup", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs, results = read_table(spark, sf_dir, "documents"), Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = results.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
