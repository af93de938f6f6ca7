"""Jobs over the stored corpus tables: each takes (spark, tables folder) and returns its full result.

Classifiers learn from one part of the documents and leave another part out, so that
their accuracy can be measured. The part is set by a checksum of the document id.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import bpe, decontaminate, fill_middle, language, licences, neighbours, pseudonyms, quality, repeats, simhash, token_files, toxicity
from ridelog.session import new_run_folder
from ridelog.sources.tables import read_table


# Environment variable with the secret that pseudonyms depend on; without it each run draws its own.
PSEUDONYM_KEY = "PSEUDONYM_KEY"


def _held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _labelled(spark: SparkSession, tables_dir: str, label: str, parts: int, part: int) -> DataFrame:
    """Documents that may be learned from, with their label."""
    docs = read_table(spark, tables_dir, "documents").where(~_held_out(parts, part)).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(F.col(label).isNotNull()).select("doc_id", label)
    return docs.join(labels, "doc_id")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.where(~_held_out(4, 2)).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", _held_out(4, 2).alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def train_quality(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """Quality classifier learned from the labelled documents that are not held out."""
    return quality.train(_labelled(spark, tables_dir, "quality", 3, 1))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.5)."""
    model = train_quality(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", _held_out(3, 1).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def tokenizer_file(name: str) -> str:
    """Text of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of every document, encoded and decoded again with the byte-level tokenizer."""
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files and describe each document as read back from them."""
    definition = tokenizer_file("word_bpe_49k.json")
    folder = new_run_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, definition, end_id=1)
    return token_files.stored_token_digests(spark, folder)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector: ``query_id, rank, vec_id, score``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.3)."""
    model = toxicity.train(_labelled(spark, tables_dir, "toxic", 4, 2))
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", _held_out(4, 2).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: ``doc_id, fingerprint, component_id``."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat or paraphrase benchmark items: ``doc_id, item_id, cosine, covered``."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data in their texts replaced by pseudonyms."""
    return pseudonymised(read_table(spark, tables_dir, "documents"))


def pseudonymised(docs: DataFrame) -> DataFrame:
    """``docs`` with pseudonyms under the key that the environment names, or a random one that nobody keeps."""
    return pseudonyms.pseudonymise_column(docs, os.environ.get(PSEUDONYM_KEY) or secrets.token_hex(32))


def scan_document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in each document: ``doc_id, licences, sentences``."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every document in compressed frames, cut a fill-in-the-middle sample from each and describe it by checksums."""
    folder = new_run_folder(spark, "frames")
    fill_middle.store_frames(read_table(spark, tables_dir, "documents")).write.parquet(folder)
    return fill_middle.sample_digests(fill_middle.fill_in_middle(spark.read.parquet(folder)))


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove strings that occur earlier in the corpus from every document and describe what is left by a checksum."""
    return repeats.repeat_report(read_table(spark, tables_dir, "documents"))
