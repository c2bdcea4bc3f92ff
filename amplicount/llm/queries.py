"""Each corpus operation with its production parameters, over a folder of tables.

Functions take a session and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``pages`` as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicount.llm import (boilerplate_lines, byte_bpe, decontaminate, line_rules, packing, personal_data,
                            quality_grade, repeated_passages, secret_scan, simhash, source_divergence, url_rules)
from amplicount.llm.common import read
from amplicount.llm.url_rules import UrlRule

URL_RULES = [
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
]


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.report(personal_data.find_personal_data(read(spark, folder, "documents")))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words that an earlier document holds too, removed."""
    out = repeated_passages.remove_repeats(read(spark, folder, "documents"))
    return out.select("row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and other secrets in every document."""
    return secret_scan.report(secret_scan.find_secrets(read(spark, folder, "documents")), ["assign", "access", "hex"])


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the line rules for every document."""
    return line_rules.clean_lines(read(spark, folder, "documents")).select("row.doc_id", "*").drop("row", "text")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.pieces(read(spark, folder, "documents"), tokenizer))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the address of every page."""
    return url_rules.judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES).select("row.page_id", "*").drop("row")


def remove_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return boilerplate_lines.remove_boilerplate(read(spark, folder, "documents")).select("row.doc_id", "n_lines", "n_removed", "text")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and which documents they contaminate."""
    found = decontaminate.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return decontaminate.judged(found).select("row.doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the first document of its near-duplicates."""
    no_id = F.lit((1 << 63) - 1)
    return simhash.near_duplicates(read(spark, folder, "documents")).select(
        F.nullif("id", no_id).alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.nullif("first_id", no_id).alias("component_id"))


def _model(spark: SparkSession, folder: str) -> quality_grade.GradeModel:
    return quality_grade.fit(read(spark, folder, "documents"), quality_grade.graded(read(spark, folder, "labels")))


def grade_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    out = quality_grade.grade_documents(read(spark, folder, "documents"), _model(spark, folder))
    return out.select("row.doc_id", "graded.*")


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that each overuses."""
    return source_divergence.divergence(read(spark, folder, "documents"))


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document by a byte-level vocabulary, and what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    out = byte_bpe.decode(byte_bpe.encode(read(spark, folder, "documents"), ranks), ranks)
    return out.select("row.doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


# --- stages of the corpus pipeline: the documents left, in the same columns -----

def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality_grade.grade_documents(docs, _model(spark, folder)).where("graded.kept").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    out = boilerplate_lines.remove_boilerplate(docs)
    return out.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages; contaminated ones go whole."""
    return decontaminate.remove_passages(docs, read(spark, folder, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The placement of every document in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.pieces(docs, tokenizer))
