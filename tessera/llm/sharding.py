"""Divide a corpus into shards of nearly equal bytes that keep equal texts together.

Documents are ordered by a hash of their text. A sample of these keys, drawn in proportion to size, gives
splitters that cut the order into ranges of about equal bytes, whose true sizes are then counted. A range
is overfull when many copies of one text lie in it: such groups are taken out and dealt to the shards,
largest first, and only a group larger than a shard is subdivided. The other documents fill the shards
up in the order of their keys. DataFrame operations only; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import text_of, written

#: Ranges per shard, and the most rows that a range is meant to have.
RANGES = 64
RANGE_ROWS = 1 << 20
#: Keys drawn for each range.
DRAWS = 32


def _before(total: str, by: Window) -> Column:
    """The sum over earlier rows of ``by``, an ordered window."""
    return F.coalesce(F.sum(total).over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _find_interval(rows: DataFrame, value: str, intervals: DataFrame, width: int) -> DataFrame:
    """Join each row to the interval (low to last) its value lies in.

    ``intervals`` is listed under each stretch of 2**width values it touches, which makes this an equi-join.
    """
    stretches = F.sequence(F.shiftright("low", width), F.shiftright("last", width))
    listed = written(intervals.withColumn("stretch", F.explode(stretches)), "intervals")
    found = rows.withColumn("stretch", F.shiftright(value, width)).join(listed, "stretch")
    return found.where(F.col(value).between(F.col("low"), F.col("last"))).drop("stretch", "last")


def sampled_ranges(rows: DataFrame, ranges: int, total: int) -> DataFrame:
    """Ranges of keys (low, last) of about equal bytes, from keys drawn in proportion to size."""
    chance = F.pmod(F.xxhash64("id", "key", F.lit("draw")), F.lit(1 << 32)) / float(1 << 32)
    draws = rows.withColumn("draws", F.floor(F.col("size") * (ranges * DRAWS / total) + chance)).where("draws > 0")
    keys = draws.groupBy("key").agg(F.sum("draws").alias("draws"))
    # About DRAWS rows for each range, whatever the number of documents.
    quantile = F.floor(_before("draws", Window.orderBy("key")) * ranges / F.sum("draws").over(Window.partitionBy()))
    lows = keys.withColumn("range", quantile).groupBy("range").agg(F.min("key").alias("low"))
    first = F.lag("low").over(Window.orderBy("low")).isNull()
    lows = lows.select(F.when(first, F.lit(-(1 << 63))).otherwise(F.col("low")).alias("low"))
    return lows.select("low", F.coalesce(F.lead("low").over(Window.orderBy("low")) - 1, F.lit((1 << 63) - 1)).alias("last"))


def _deal_large_groups(rows: DataFrame, shards: int, total: int, ranges: int) -> DataFrame:
    """(key, blocks, block, dealt): groups of equal texts above the size of a range, and the shard of each block.

    A group is one block, unless it is larger than a shard. Blocks are dealt back and forth, largest first.
    """
    range_bytes, share = total / ranges, total / shards
    overfull = rows.groupBy("low").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * range_bytes).select("low")
    groups = rows.join(overfull, "low", "left_semi").groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > range_bytes)
    blocks = F.when(F.col("bytes") > share, F.ceil(F.col("bytes") * 2 / share)).otherwise(1).cast("int")
    dealt = groups.withColumn("blocks", blocks).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    number = F.row_number().over(Window.orderBy(F.desc(F.col("bytes") / F.col("blocks")), "key", "block")) - 1
    turn = number % shards
    back = F.floor(number / shards) % 2 == 1
    return dealt.select("key", "blocks", "block", F.when(back, shards - 1 - turn).otherwise(turn).cast("int").alias("dealt"))


def _shard_room(taken: DataFrame, shards: int, rest: int) -> DataFrame:
    """(shard, low, last): the stretch of the remaining bytes with which each shard is filled up.

    All shards are filled to one level; those that large groups raise above it get nothing more.
    """
    loads = taken.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(taken, "shard", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    upto = Window.orderBy("taken", "shard").rowsBetween(Window.unboundedPreceding, 0)
    levels = loads.withColumn("level", (F.lit(rest) + F.sum("taken").over(upto)) / F.count("*").over(upto))
    room = levels.withColumn("room", F.greatest(F.min("level").over(Window.partitionBy()) - F.col("taken"), F.lit(0.0)))
    by_shard = Window.orderBy("shard")
    edges = room.withColumn("low", F.ceil(_before("room", by_shard)).cast("long"))
    edges = edges.withColumn("high", F.ceil(F.sum("room").over(by_shard.rowsBetween(Window.unboundedPreceding, 0))).cast("long"))
    # The last shard with room takes whatever rounding leaves.
    last = F.max(F.when(F.col("high") > F.col("low"), F.col("shard"))).over(Window.partitionBy())
    return edges.where("high > low").select("shard", "low", F.when(F.col("shard") < last, F.col("high") - 1).otherwise(F.greatest("low", F.lit(rest))).alias("last"))


def assign_shards(documents: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, size (bytes of its text plus 1), text_crc32, text_key, shard and slot.

    Slots number each shard's documents from 0 without gaps. Equal texts share a shard, unless they are
    together larger than one. NULL texts are empty texts; repeated rows have slots of their own. Reruns
    agree, except that repeated rows with one id may swap slots. Without documents the result is empty.
    """
    content = text_of(text)
    rows = documents.select(
        F.col(doc_id).alias("id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("key"),
    )
    rows = written(rows, "shard-sizes")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    ranges = max(shards * RANGES, count // RANGE_ROWS)
    width = 64 - ranges.bit_length()
    rows = written(_find_interval(rows, "key", written(sampled_ranges(rows, ranges, total), "shard-ranges"), width), "shard-rows")

    large = written(_deal_large_groups(rows, shards, total, ranges), "large-groups")
    kinds = large.select("key", "blocks").distinct()
    rows = rows.join(kinds, "key", "left").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = written(rows.join(large.drop("blocks"), ["key", "block"], "left"), "shard-blocks")

    single = rows.where("dealt IS NULL")
    rest = single.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    taken = rows.where("dealt IS NOT NULL").groupBy(F.col("dealt").alias("shard")).agg(F.sum("size").alias("taken"))
    room = _shard_room(taken, shards, rest)
    offsets = written(single.groupBy("low").agg(F.sum("size").alias("bytes")).select("low", _before("bytes", Window.orderBy("low")).alias("offset")), "range-offsets")
    # A group of equal texts starts where all smaller keys end.
    smaller = F.sum("size").over(Window.partitionBy("low").orderBy("key").rangeBetween(Window.unboundedPreceding, -1))
    starts = single.withColumn("smaller", F.coalesce(smaller, F.lit(0))).join(offsets, "low").withColumn("start", F.col("offset") + F.col("smaller"))
    starts = starts.withColumnRenamed("low", "piece").drop("offset", "smaller", "block", "blocks", "dealt")
    filled = _find_interval(starts, "start", room, max(1, (total // shards).bit_length() - 1)).select("id", "size", "text_crc32", "key", "shard", "piece")

    # Large groups are numbered in pieces too.
    piece = F.pmod(F.xxhash64("id", F.lit("piece")), F.lit(ranges))
    dealt = rows.where("dealt IS NOT NULL").select("id", "size", "text_crc32", "key", F.col("dealt").alias("shard"), piece.alias("piece"))
    return _number_slots(written(filled.unionByName(dealt), "sharded")).select(
        F.col("id").alias(doc_id), "size", "text_crc32", F.col("key").alias("text_key"), "shard", "slot"
    )


def _number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: numbers within each piece of a shard, after those of the shard's earlier pieces."""
    pieces = rows.groupBy("shard", "piece").agg(F.count("*").alias("rows"))
    pieces = written(pieces.select("shard", "piece", _before("rows", Window.partitionBy("shard").orderBy("piece")).alias("earlier")), "shard-pieces")
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key", "id")) - 1
    return rows.withColumn("within", within).join(pieces, ["shard", "piece"]).withColumn("slot", F.col("earlier") + F.col("within"))


def write_shards(documents: DataFrame, assigned: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the documents with all their columns under ``path``, one folder ``shard=<number>`` per shard.

    ``assigned`` comes from :func:`assign_shards`. Rows that repeat an id and its text go to one shard.
    """
    where = assigned.groupBy(F.col(doc_id).alias("assigned_id"), F.col("text_key").alias("assigned_key")).agg(F.min("shard").alias("shard"))
    placed = documents.join(where, F.col(doc_id).eqNullSafe(F.col("assigned_id")) & (F.xxhash64(text_of(text)) == F.col("assigned_key")))
    placed.select(*[documents[c] for c in documents.columns], where["shard"]).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
