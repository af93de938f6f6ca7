"""Preparation of a text corpus for training, stage by stage.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps, with
the columns of the documents table; the last one returns their token ids. A runner
stores each stage's result as Parquet and reads it back for the next, so a failed run
can go on from the last stage that ended, and every plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import bpe, corpus_jobs, decontaminate, quality, simhash
from ridelog.session import new_run_folder
from ridelog.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below one half."""
    model = corpus_jobs.train_quality(spark, sf_dir)
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat or paraphrase a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return corpus_jobs.pseudonymised(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text they decode to left out: ``doc_id, lang, source, ids``."""
    coded = bpe.round_trip(F.col("text"), corpus_jobs.tokenizer_file("byte_bpe_50k.json"))
    return docs.select("doc_id", "lang", "source", coded.alias("coded")).select("doc_id", "lang", "source", "coded.ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last result."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
