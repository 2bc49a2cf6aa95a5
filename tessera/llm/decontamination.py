"""Find passages of benchmark items in documents, with DataFrame operations only.

Every item is compared with windows of its own number of words. A window can reach the similarity only
if it shares a run of five words with the item, so windows are laid where such a run puts the item's
start. Each window gets a 64-bit SimHash of its words. The fingerprints are cut into ``RADIUS + 1``
blocks: two that differ in at most ``RADIUS`` bits agree on some block, so a join on blocks finds every
window within the radius. Blocks this short are shared by most fingerprints, so a window is only joined
with the items that it shares a run with. The pairs found are then measured exactly, by the weighted
Jaccard similarity of their five-word shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_of, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts with similar shingles differ in 5 to 9 of 64 bits on average; this is over three deviations more.
RADIUS = 19
#: Benchmark shingles that are sent to all executors at once; larger benchmarks are searched in blocks.
BROADCAST_SHINGLES = 1_000_000


def words_of(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text_of(text)), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str) -> Column:
    """The hash of each run of five words in an array column; empty for fewer words."""
    last = F.size(words) - SHINGLE_WORDS
    runs = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<bigint>"))


def with_fingerprint(rows: DataFrame) -> DataFrame:
    """Add the SimHash of ``words``: 64 bits, each set when most of the words' hashes have it set."""
    hashed = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    ones = lambda bit: F.aggregate("hashes", F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.when(ones(bit) * 2 > F.size("hashes"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(F.lit(0).cast("bigint")))
    return hashed.withColumn("fingerprint", F.aggregate(bits, F.lit(0).cast("bigint"), lambda found, bit: found.bitwiseOR(bit))).drop("hashes")


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's blocks with their numbers; any two within the radius share one."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(
        *[
            F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
            for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
        ]
    )


def _windows(documents: DataFrame, anchors: DataFrame) -> DataFrame:
    """(id, start, size, item): where each item may lie in documents, by the runs of five words they share."""
    words = documents.select("id", words_of("text").alias("words"))
    runs = words.select("id", F.posexplode(_shingles("words")).alias("at", "shingle"))
    return (
        runs.join(F.broadcast(anchors), "shingle")
        .select("id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "size", "item")
        .distinct()
    )


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """Which documents hold which items: doc_id, item_id, start_word, n_words and similarity, best window each.

    Case and punctuation don't count. Items of fewer than five words, empty and NULL ones are no evidence
    of a copy and match nothing; documents that short hold nothing. Items that repeat a text are all
    reported. Documents without a passage have no row.
    """
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item"), words_of(text).alias("words")).distinct()
    items = items.where(F.size("words") >= SHINGLE_WORDS).withColumn("size", F.size("words"))
    items = written(with_fingerprint(items), "benchmark-items")
    anchors = written(
        items.select("item", "size", F.posexplode(_shingles("words")).alias("offset", "shingle")).distinct(), "benchmark-anchors"
    )
    rounds = -(-anchors.count() // BROADCAST_SHINGLES) or 1
    found = _windows(source, anchors.where(F.pmod("shingle", F.lit(rounds)) == 0))
    for i in range(1, rounds):
        found = found.unionByName(_windows(source, anchors.where(F.pmod("shingle", F.lit(rounds)) == i)))
    places = written(found.distinct(), "benchmark-windows")

    starts = places.groupBy("id").agg(F.collect_set(F.struct("start", "size")).alias("places"))
    texts = source.join(written(starts, "benchmark-places"), "id").select("id", "places", words_of("text").alias("words"))
    cut = F.transform("places", lambda p: F.struct(p["start"].alias("start"), p["size"].alias("size"), F.slice("words", p["start"] + 1, p["size"]).alias("words")))
    windows = texts.select("id", F.explode(cut).alias("w")).select("id", "w.*").distinct()
    windows = written(with_fingerprint(windows), "benchmark-fingerprints")

    near = (
        places.join(windows.select("id", "start", "size", "fingerprint"), ["id", "start", "size"])
        .select("id", "start", "size", "item", "fingerprint", F.explode(_blocks("fingerprint")).alias("b"))
        .join(items.select("item", "size", F.col("fingerprint").alias("wanted"), F.explode(_blocks("fingerprint")).alias("b")), ["item", "size", "b"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted"))) <= RADIUS)
        .select("id", "start", "size", "item")
        .distinct()
    )
    pairs = written(near, "benchmark-pairs")
    pair = ["id", "start", "size", "item"]
    ours = pairs.join(windows, ["id", "start", "size"]).select(*pair, F.explode(_shingles("words")).alias("s"), F.lit(1).alias("a"), F.lit(0).alias("b"))
    theirs = pairs.join(items.select("item", "size", "words"), ["item", "size"]).select(
        *pair, F.explode(_shingles("words")).alias("s"), F.lit(0).alias("a"), F.lit(1).alias("b")
    )
    weighed = ours.unionByName(theirs).groupBy(*pair, "s").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    scores = weighed.groupBy(*pair).agg((F.sum(F.least("a", "b")) / F.sum(F.greatest("a", "b"))).alias("similarity"))
    best = (
        scores.where(F.col("similarity") >= SIMILARITY)
        .groupBy("id", "item")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"), "size")).alias("best"))
    )
    return best.select(
        F.col("id").alias(doc_id), F.col("item").alias(item_id), (-F.col("best.start")).alias("start_word"), F.col("best.size").alias("n_words"), "best.similarity"
    )
