"""From raw documents to token files: a training corpus in five stages.

Each stage is a function of (spark, docs, tables folder). All but the last return the columns of the
documents they were given. ``run`` writes what a stage returns as Parquet and gives it to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_id, mixing, near_dedup, token_files
from tessera.llm.common import shared_folder, written
from tessera.llm.queries import read, tokenizer_text

#: A document is kept if its language knows at least this share of its trigrams.
KNOWN_SHARE = 0.3
#: Slots of the mix that are written together, at most 4 million words.
STRETCH = 4096


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``dropped``."""
    return docs.join(written(dropped.select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped"), F.col("doc_id") == F.col("dropped_id"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the corpus is labelled with."""
    found = language_id.identify_languages(docs, language_id.fit_languages(docs))
    return _without(docs, found.where((F.col("lang_pred") == language_id.UNDETERMINED) | (F.col("score") < KNOWN_SHARE)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return _without(docs, near_dedup.near_duplicate_classes(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontamination.benchmark_passages(docs, read(spark, tables_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares.

    A document comes once for every slot that takes its first word, in the order of the slots within each
    stretch of them, so every part of the result is near the target shares. Documents without words go.
    Of rows that repeat an id, each comes as often as the first of them.
    """
    mix, _, _ = mixing.mix_sources(docs)
    # A document is taken at most mixing.EPOCHS times, so these lists are short.
    rows = mix.where("first").groupBy("id", "row").agg(F.collect_list("slot").alias("slots"))
    taken = rows.groupBy(F.col("id").alias("mixed_id")).agg(F.min_by("slots", "row").alias("mixed_slots"))
    # Both sides are sorted at every size: a corpus has too many documents to broadcast.
    repeated = docs.join(written(taken, "mix-slots").hint("merge"), F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    placed = repeated.select(*[docs[c] for c in docs.columns], F.explode("mixed_slots").alias("mixed_slot"))
    return placed.repartition(F.floor(F.col("mixed_slot") / STRETCH)).sortWithinPartitions("mixed_slot").drop("mixed_slot")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, in the order it comes in, and return where each document lies in them."""
    path = f"{shared_folder(spark)}/corpus-tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, tokenizer_text(), by_id=False)
    return token_files.token_index(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the last stage's result."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
