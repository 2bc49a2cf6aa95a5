"""The corpus operators applied to whole tables: one function of (spark, tables folder) for each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import job_dir
from tessera.llm import (
    decontamination,
    exact_dedup,
    importance_resampling,
    language_id,
    mixing,
    near_dedup,
    personal_data,
    quality,
    secret_scan,
    sharding,
    spelling_variants,
    token_files,
    toxicity,
)
from tessera.llm.common import shared_folder
from tessera.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(folds: int) -> Column:
    """A document's fold for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(spark: SparkSession, tables_dir: str, labels: DataFrame, size: int) -> DataFrame:
    """The documents of at most ``size`` labels, picked by a hash of their id, with their labels."""
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return read(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer's JSON text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document; the ledger stays for the next run over this folder."""
    ledger = job_dir(spark, "secret_ledger", tables_dir)
    return secret_scan.secret_report(secret_scan.scan_secrets(read(spark, tables_dir, "documents"), ledger))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_dedup.mark_duplicates(read(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report from them where each one lies."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read(spark, tables_dir, "documents"), path, tokenizer_text())
    return token_files.token_index(spark, path)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and the language section within the source."""
    labels = read(spark, tables_dir, "labels").where("quality IS NOT NULL").select("doc_id", "quality")
    model = quality.fit_quality(labelled_sample(spark, tables_dir, labels, quality.SAMPLE))
    return quality.score_quality(read(spark, tables_dir, "documents"), model, host="source", path="lang")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    documents = read(spark, tables_dir, "documents")
    filters = language_id.fit_languages(documents.where(fold(4) != 2))
    return language_id.identify_languages(documents, filters).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mixing_report(read(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four of five folds of the labels."""
    labels = read(spark, tables_dir, "labels").where("toxic IS NOT NULL").where(fold(5) != 0).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(labelled_sample(spark, tables_dir, labels, toxicity.SAMPLE))
    scored = toxicity.score_toxicity(read(spark, tables_dir, "documents"), model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "passages")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    return decontamination.benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read(spark, tables_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents of 20 or more words, drawn towards the wording of the benchmark items."""
    return importance_resampling.resample_towards(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def vocabulary_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants in the documents' vocabulary, with a known misspelling in every 31st word."""
    return spelling_variants.corpus_variants(read(spark, tables_dir, "documents"), misspell_every=31)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents in eight shards of nearly equal bytes, equal texts together."""
    assigned = sharding.assign_shards(read(spark, tables_dir, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return assigned.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
