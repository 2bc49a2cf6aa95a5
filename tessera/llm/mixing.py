"""Mix sources to target weights by a low-discrepancy schedule, with DataFrame operations only.

Slot n is the golden-ratio point frac(n * phi); its place among the sources' cumulative shares of slots
names the source that fills it, so every stretch of the mix, not just the whole, is near the target
shares. Each source's documents are shuffled, laid end to end and cut into blocks of equally many words;
the k-th slot of a source takes its k-th block, starting over at the end. A small source has shorter
blocks and more slots for its words, so it reaches its target however large the rest of the corpus is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import text_of, written

#: Weights of the sources in order, repeating.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
EPOCHS = 3
#: Words in a block; fewer in sources that would have less than ``SOURCE_BLOCKS`` such blocks.
SLOT_WORDS = 1024
SOURCE_BLOCKS = 1 << 14
#: Running sums over a source or the schedule are taken in parts: by hash, and by stretches of slots.
PARTS = 1024
STRETCH = 1 << 16
#: Cells of the unit interval by which points find their source.
CELLS = 4096
#: Two successive Fibonacci numbers: their quotient is the golden ratio, and whole numbers keep billions of points apart.
STEP, POINTS = 365435296162, 591286729879


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space."""
    return F.size(F.array_remove(F.split(text_of(text), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source (columns source, source_size) its target: shares by weight of the total size.

    No target exceeds ``EPOCHS`` times its source; the excess goes to the others by weight. With limits
    sorted by limit over weight, the sources up to some place are at their limit and the rest share what
    remains. One row per source is sorted, never the documents.
    """
    order = Window.orderBy("source_order")
    number = F.row_number().over(order)
    weighed = (
        sizes.withColumn("source_order", F.struct(F.col("source").isNull(), "source"))
        .withColumn("number", number)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), F.pmod(F.col("number") - 1, F.lit(len(WEIGHTS))) + 1))
        .withColumn("limit", F.col("source_size") * float(EPOCHS))
    )
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_ratio), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0.0))
    )
    leveled = weighed.withColumn("level", level)
    # Where limits stop binding, the level is the common share per weight; past that place it can only fall.
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return leveled.withColumn("target", F.least(F.col("limit"), common * F.col("weight"))).select(
        "number", "source", "source_size", "target"
    )


def _running(frame: DataFrame, keys: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each one, by ``part`` and ``order`` within ``keys``.

    Parts are summed first, so a hot key is spread over as many tasks as it has parts.
    """
    parts = frame.groupBy(*keys, part).agg(F.sum(value).alias("in_part"))
    offset = F.coalesce(F.sum("in_part").over(Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = written(parts.select(*keys, part, offset.alias("before_part")), "mix-parts")
    within = F.sum(value).over(Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (
        frame.withColumn("within", F.coalesce(within, F.lit(0)))
        .join(parts, [*keys, part])
        .withColumn(name, F.col("before_part") + F.col("within"))
        .drop("before_part", "within")
    )


def _golden_point(number: str) -> Column:
    """frac(number * phi), for numbers below 2**43. The number is multiplied in two parts to stay within 64 bits."""
    low, high = F.col(number).bitwiseAND(F.lit((1 << 20) - 1)), F.shiftright(number, 20)
    return F.pmod(low * F.lit(STEP) + high * F.lit((STEP << 20) % POINTS), F.lit(POINTS)) / F.lit(POINTS)


def _schedule(targets: DataFrame) -> DataFrame:
    """(slot, number, rank): the source of every slot, and how many slots that source had before."""
    spark = targets.sparkSession
    needed = F.sum(F.col("target") / F.col("block_words"))
    slots = math.ceil(targets.agg(needed).first()[0] or 0)
    total = needed.over(Window.partitionBy())
    upto = needed.over(Window.orderBy("number"))
    edges = targets.select("number", F.try_divide(upto, total).alias("high"))
    before = F.lag("high", 1, 0.0).over(Window.orderBy("number"))
    last = F.lead("number").over(Window.orderBy("number")).isNull()
    shares = edges.select("number", before.alias("low"), F.when(last, F.lit(1.0)).otherwise(F.col("high")).alias("high"))
    ranges = shares.where("high > low").select(
        "number", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell")
    )
    points = spark.range(slots).select(F.col("id").alias("slot"), _golden_point("id").alias("point"))
    placed = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(written(ranges, "mix-ranges"), "cell")
        .where("point >= low AND point < high")
        .select("slot", "number", F.floor(F.col("slot") / STRETCH).alias("stretch"), F.lit(1).alias("one"))
    )
    return _running(placed, ["number"], "stretch", ["slot"], "one", "rank").select("slot", "number", "rank")


def mix_sources(documents: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Schedule all documents: the mix, the documents' sizes and the sources' targets.

    The mix has a row for each piece of a document in a slot: slot, row, id, at (the piece's first word in
    its source's order), words, and first (the piece begins the document). Sizes have row, id, number
    and size; row tells apart documents that repeat an id; number names the source in ``targets``. NULL sources are one source, the last. Documents
    without words are in no slot. Rows that repeat an id are documents of their own with equal ids.
    The order is by hash of id and size, so reruns agree.
    """
    counted = documents.select(F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"), word_count(text).alias("size"))
    # Written once, the number tells apart rows that repeat an id.
    counted = written(counted.withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    block_words = F.greatest(F.lit(1), F.least(F.lit(SLOT_WORDS), F.floor(F.col("source_size") / SOURCE_BLOCKS)))
    targets = source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumn("block_words", block_words)
    targets = written(targets, "mix-targets")
    names = targets.select("number", F.col("source").alias("named"), "block_words")
    sizes = counted.join(names, counted["source"].eqNullSafe(names["named"])).select("row", "id", "number", "size", "block_words")

    shuffled = sizes.where("size > 0").withColumn("mixed", F.xxhash64("id", F.lit("mix")))
    shuffled = shuffled.withColumn("part", F.shiftrightunsigned("mixed", 54).cast("int"))
    laid = _running(shuffled, ["number"], "part", ["mixed", "id", "size", "row"], "size", "start")
    end, words = F.col("start") + F.col("size"), F.col("block_words")
    blocks = F.sequence(F.floor(F.col("start") / words), F.floor((end - 1) / words))
    pieces = laid.select("row", "id", "number", "start", end.alias("end"), "block_words", F.explode(blocks).alias("block")).select(
        "row",
        "id",
        "number",
        "block",
        F.greatest("start", F.col("block") * words).alias("at"),
        (F.least("end", (F.col("block") + 1) * words) - F.greatest("start", F.col("block") * words)).alias("words"),
        (F.col("start") >= F.col("block") * words).alias("first"),
    )
    number_of_blocks = F.ceil(F.col("source_size") / words)
    taken = (
        _schedule(targets)
        .join(targets.select("number", "source_size", "block_words"), "number")
        .where(F.col("rank") < number_of_blocks * EPOCHS)
        .select("slot", "number", F.pmod("rank", number_of_blocks).alias("block"))
    )
    return taken.join(pieces, ["number", "block"]).select("slot", "row", "id", "at", "words", "first"), sizes.select("row", "id", "number", "size"), targets


def mixing_report(documents: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes of it."""
    mix, sizes, targets = mix_sources(documents, doc_id, source, text)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return (
        sizes.join(taken, "row", "left")
        .join(targets, "number")
        .select(F.col("id").alias(doc_id), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
