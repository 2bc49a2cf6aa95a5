"""Resample a corpus towards the distribution of a target text collection.

Runs of words are counted in hashed buckets over the corpus and over the target. A bucket's gain is the
log ratio of its two smoothed frequencies, and a document's weight is the sum of its features' gains,
looked up in one array. Gumbel noise, fixed by the document's id, turns "the highest scores" into a
draw without replacement in proportion to exp(weight).

The highest scores are found by parallel sorting by regular sampling: every partition is sorted on its
own, every so many-th score of these runs gives splitters, the segments between splitters are exchanged and
merged, and the sizes of earlier segments turn places in a segment into exact ranks. Only segments that
can hold a drawn document are exchanged.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import default_parallelism
from tessera.llm.common import text_of, written

#: Hashed features are counted in so many buckets.
BUCKETS = 10_000
#: Gains, weights and noise are whole thousandths.
SCALE = 1000
#: Splitters are chosen among about this many regularly placed scores, whatever the size of the corpus.
PICKS = 1 << 18
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str = "text") -> Column:
    """Stretches of digits, letters and all characters beyond ASCII, with A-Z in lower case."""
    lowered = F.translate(text_of(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def features_of(words: Column, longest: int = 1) -> Column:
    """All runs of 1 to ``longest`` consecutive words, joined by one space, repeats kept."""
    runs = [words]
    for size in range(2, longest + 1):
        joined = F.transform(words, lambda _, i: F.when(i + size <= F.size(words), F.array_join(F.slice(words, i + 1, size), " ")))
        runs.append(F.array_compact(joined))
    return reduce(lambda a, b: F.concat(a, b), runs)


def _bucket(feature: Column) -> Column:
    return (F.crc32(feature.cast("binary")) % BUCKETS).cast("int")


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1) -> dict[int, int]:
    """How many features of all texts fall in each bucket: at most ``BUCKETS`` numbers."""
    words = texts.select(words_of(text).alias("words"))
    features = words.select(F.explode(features_of(F.col("words"), longest)).alias("feature"))
    return {r["bucket"]: r["features"] for r in features.groupBy(_bucket(F.col("feature")).alias("bucket")).agg(F.count("*").alias("features")).collect()}


def whole_numbers(values: list[int]) -> Column:
    """The list as one array constant."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def bucket_gains(corpus: dict[int, int], target: dict[int, int]) -> list[int]:
    """Per bucket the log ratio of its share of the target to its share of the corpus, one added to every count."""
    in_corpus, in_target = sum(corpus.values()) + BUCKETS, sum(target.values()) + BUCKETS
    ratio = lambda b: (target.get(b, 0) + 1) * in_corpus / ((corpus.get(b, 0) + 1) * in_target)
    return [math.floor(SCALE * math.log(ratio(b))) for b in range(BUCKETS)]


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise in whole thousandths that depends on the seed and the id alone."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.ln(-F.ln(uniform))).cast("long")


def weigh_documents(documents: DataFrame, gains: list[int], seed: int, doc_id: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """Per document: id, words, n_features, weight and score (the weight with its noise)."""
    table = whole_numbers(gains)
    counted = documents.select(F.col(doc_id).alias("id"), words_of(text).alias("all_words"))
    features = features_of(F.col("all_words"), longest)
    weight = F.aggregate(features, F.lit(0).cast("long"), lambda total, f: total + F.get(table, _bucket(f)))
    weighed = counted.select("id", F.size("all_words").alias("words"), F.size(features).cast("long").alias("n_features"), weight.alias("weight"))
    return weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))


def rank_highest(scored: DataFrame, drawn: int, eligible: Column) -> DataFrame:
    """Add ``rank`` (1, 2, 3...) to the ``drawn`` highest of the eligible rows by score, then smaller id.

    ``scored`` has columns id and score and is read more than once, so it should be a stored table. All
    rows come back, the others with a NULL rank. The noise in the scores spreads even equal documents, so
    segments between scores stay of a size.
    """
    runs = written(scored.withColumn("eligible", eligible).sortWithinPartitions(F.desc("eligible"), F.desc("score"), "id"), "score-runs")
    total = runs.where("eligible").count()
    segments = default_parallelism(scored.sparkSession)
    step = max(1, total // PICKS)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    picks = runs.withColumn("place", place).where(F.col("eligible") & (F.col("place") % step == 0)).select("score")
    parts = F.ntile(segments).over(Window.orderBy("score"))
    splitters = [r[0] for r in picks.withColumn("part", parts).groupBy("part").agg(F.min("score").alias("low")).select("low").distinct().orderBy("low").collect()]

    edges = [-math.inf, *map(float, splitters[1:]), math.inf]
    if len(edges) == 2:
        edges.insert(1, 0.0)
    runs = runs.withColumn("score_number", F.col("score").cast("double"))
    placed = Bucketizer(splits=edges, inputCol="score_number", outputCol="segment").transform(runs)
    placed = placed.withColumn("segment", F.col("segment").cast("int"))
    sizes = {r["segment"]: r["size"] for r in placed.where("eligible").groupBy("segment").agg(F.count("*").alias("size")).collect()}
    # Prefix counts from the highest segment down: the number of eligible rows with higher scores.
    before = [sum(n for other, n in sizes.items() if other > segment) for segment in range(len(edges) - 1)]
    lowest = next(segment for segment, higher in enumerate(before) if higher < max(drawn, 1))

    exchanged = F.col("eligible") & (F.col("segment") >= lowest)
    within = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "id"))
    ranked = placed.where(exchanged).withColumn("at", within + F.get(whole_numbers(before), F.col("segment")))
    drawn_rows = ranked.select(*scored.columns, F.when(F.col("at") <= drawn, F.col("at")).cast("long").alias("rank"))
    return drawn_rows.unionByName(placed.where(~exchanged).select(*scored.columns, F.lit(None).cast("long").alias("rank")))


def resample_towards(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    longest: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those like the target most likely.

    Returns every document with n_features, weight, score and rank, which is NULL for those not drawn. The
    corpus counts come from all documents and the target's from all its texts. NULL texts have no words
    and weight 0; without documents the result is empty. Rows that repeat an id are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(documents, text, longest), bucket_counts(target, target_text, longest))
    scored = written(weigh_documents(documents, gains, seed, doc_id, text, longest), "document-scores")
    eligible = F.col("words") >= min_words
    ranked = rank_highest(scored, percent * scored.where(eligible).count() // 100, eligible)
    return ranked.select(F.col("id").alias(doc_id), "n_features", "weight", "score", "rank")
