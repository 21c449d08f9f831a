"""Prepare a document table for training: language, duplicates, benchmark leaks, personal data, packing.

Every stage takes the documents that the one before it kept and returns them with the same columns; the
last returns the packed pieces.  Other columns than those of the documents table pass through, whatever their names.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.decontamination import benchmark_overlap
from tally.llm.language import identify_languages
from tally.llm.near_duplicates import near_duplicates
from tally.llm.packing import pack_documents
from tally.llm.personal_data import masked_text, with_personal_data
from tally.session import work_path
from tally.sources.files import read_table

MIN_LANGUAGE_SCORE = 0.35


def _by_row(docs: DataFrame) -> DataFrame:
    """Texts under a number for id and text together, so that rows with missing or repeated ids are judged by their own text."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def _matching(docs: DataFrame, judged: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` that ``judged``, made from :func:`_by_row`, holds or lacks."""
    same_row = F.expr("xxhash64(doc.doc_id, doc.text) = judged.doc_id")
    return docs.alias("doc").join(judged.select("doc_id").alias("judged"), same_row, how)


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts, texts without letters and texts that resemble no learned language.

    If no document has a language, nothing can be learned and all are dropped.
    """
    found = identify_languages(_by_row(docs), labelled=docs)
    known = found.filter((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return _matching(docs, known, "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Of rows that share an id, or have none, each different text stays once.  Empty and null texts resemble nothing and stay.
    """
    copies = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    shared = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id").alias("shared")
    left, same_id = left.alias("doc"), F.expr("doc.doc_id <=> shared.doc_id")
    alone = left.join(shared, same_id, "left_anti")
    return alone.unionByName(left.join(shared, same_id, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item; null texts hold nothing and stay."""
    leaks = benchmark_overlap(_by_row(docs), read_table(spark, sf_dir, "benchmark")).filter("contaminated")
    return _matching(docs, leaks, "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count characters anew; a null text stays null."""
    spans = next(name for name in (f"spans{n}" for n in count()) if name not in docs.columns)
    masked = with_personal_data(docs, name=spans).withColumn("text", masked_text(spans))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", in_a_known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
