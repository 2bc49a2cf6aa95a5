"""Near-duplicate groups by ProbMinHash, banding and exact verification.

Each text is a set of shingles of five words. ProbMinHash lets every shingle arrive as a
Poisson process whose rate is its weight; each arrival falls on one of the signature's registers, and
the earliest shingle on a register is its value. Shingles whose next arrival comes after every
register's current value are done, so long texts end early. Two signatures agree on a register with a
probability equal to the texts' probability Jaccard similarity. With equal weights this is the similarity
of the sets, which decides. Texts with repeated shingles get a second signature, whose weights grow with
the logarithm of the occurrences.

Texts that agree on all registers of a band meet in a bucket. Each bucket's smallest id is its centre, and
buckets with the same centre are one group, whose members are compared with the centre by the exact
Jaccard similarity of their shingle sets. Members like the centre are joined by it. The others, called
open, are compared with all members of their group in tiles: blocks of open members against blocks of
members, whose sizes are close enough to be similar. A tile counts shared shingles for all its pairs at
once and returns no more links than it has members. So copies cost one comparison each, a large family
is spread over many tasks, and no group is cut.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import slices, strings, text_of, written
from tessera.llm.word_hashes import hash_shingles, hash_words, mix
from tessera.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands and registers per band: of pairs at the threshold, one in 14,000 meets in no bucket.
BANDS, ROWS = 24, 5
#: A block of a tile has about so many members, or fewer with so many shingles in all.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 21
#: Columns of the 0/1 matrices that are multiplied at once.
COLUMNS = 2048
#: The low bits of a register name its shingle, the bits above hold the arrival time.
NAME = np.uint64((1 << 24) - 1)


def prob_minhash(hashes: np.ndarray, weights: np.ndarray, counts: np.ndarray, registers: int) -> np.ndarray:
    """Signatures (one row per text) of texts with ``counts`` weighted shingles each, one after another."""
    owner = np.repeat(np.arange(len(counts)), counts)
    table = np.full(len(counts) * registers, np.inf).view(np.uint64)
    name, time = hashes & NAME, np.zeros(len(hashes))
    seed, rate, arrived = hashes, weights, 0
    while len(owner):
        # With few shingles left, each takes several arrivals at once.
        steps = int(np.clip(100_000 // len(owner), 1, 64))
        nth = np.arange(arrived + 1, arrived + steps + 1, dtype=np.uint64)
        state = mix(seed[:, None] + nth * np.uint64(0x9E3779B97F4A7C15))
        wait = -np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / rate[:, None]
        times = time[:, None] + np.cumsum(wait, axis=1)
        register = mix(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(registers)
        slot = owner[:, None] * registers + register.astype(np.int64)
        np.minimum.at(table, slot.ravel(), ((times.view(np.uint64) & ~NAME) | name[:, None]).ravel())
        latest = table.view(float).reshape(len(counts), registers).max(axis=1)
        going = times[:, -1] < latest[owner]
        owner, name, rate, seed = owner[going], name[going], rate[going], seed[going]
        time, arrived = times[going, -1], arrived + steps
    return table.reshape(len(counts), registers) & NAME


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, their occurrences and number, and a key per text.

    The key is a digest of the words in order, so equal keys mean equal words.
    """
    words, word_counts = hash_words(texts)
    ends = np.cumsum(word_counts)
    keys = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).hexdigest() for a, b in zip(ends - word_counts, ends)]
    shingles, number = hash_shingles(words, word_counts, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), number)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    occurrences = np.diff(np.append(first, len(shingles)))
    return shingles[first], occurrences, np.bincount(owner[first], minlength=len(texts)), keys


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        shingles, occurrences, counts, keys = weighted_shingles(strings(rows.column("text")))
        owner = np.repeat(np.arange(len(keys)), counts)
        repeats = np.bincount(owner[occurrences > 1], minlength=len(keys)) > 0
        again = repeats[owner]
        equal = prob_minhash(shingles, np.ones(len(shingles)), counts, BANDS * ROWS)
        weighted = prob_minhash(shingles[again], 1 + np.log(occurrences[again]), counts[repeats], BANDS * ROWS)
        order = np.argsort(np.concatenate([np.arange(len(keys)), np.flatnonzero(repeats)]), kind="stable")
        signature = np.concatenate([equal, weighted])[order].reshape(-1, BANDS, ROWS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signature.shape[:2]).copy()
        for row in range(ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, row])
        stops = np.concatenate(([0], np.cumsum(1 + repeats))) * BANDS
        buckets = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(bands.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.array(keys), pa.array(counts, pa.int64()), buckets], names=["id", "key", "shingles", "buckets"]
        )


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        shingles, _, counts, _ = weighted_shingles(strings(rows.column("text")))
        ends = np.cumsum(counts)
        sets = [shingles[a:b].tobytes() for a, b in zip(ends - counts, ends)]
        yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])


def _similarity(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        found = []
        for a, b in zip(rows.column("a"), rows.column("b")):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            merged = np.sort(np.concatenate([a, b]), kind="stable")
            shared = np.count_nonzero(merged[1:] == merged[:-1])
            found.append(shared / (len(merged) - shared))
        yield pa.RecordBatch.from_arrays(
            [rows.column("center"), rows.column("id"), pa.array(found, pa.float64())], names=["center", "id", "similarity"]
        )


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (center, id) with the similarity of their shingle sets."""
    centers = sets.select(F.col("id").alias("center"), F.col("shingles").alias("a"))
    members = sets.select("id", F.col("shingles").alias("b"))
    both = pairs.join(members, "id").join(centers, "center").select("center", "id", "a", "b")
    return written(both.mapInArrow(_similarity, "center long, id long, similarity double"), "near-compared")


def similar_links(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """Links (center, id) that join all similar texts that share a bucket.

    ``texts`` has (id, text), ``placed`` has (bucket, id).
    """
    shared = placed.groupBy("bucket").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center < last")
    pairs = placed.join(shared.select("bucket", "center"), "bucket").where("id != center").select("center", "id").distinct()
    pairs = written(pairs, "near-pairs")
    candidates = pairs.select("id").unionByName(pairs.select(F.col("center").alias("id"))).distinct()
    sets = written(texts.join(written(candidates, "near-candidates"), "id", "left_semi").mapInArrow(_sets, "id long, shingles binary"), "near-shingles")

    first = _compare(pairs, sets)
    is_link = F.col("similarity") >= SIMILARITY
    members = first.select(F.col("center").alias("group"), "id", (~is_link).alias("open"))
    return first.where(is_link).select("center", "id").unionByName(_links_in_tiles(members, sets))


def _links_in_tiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (center, id) that join each open member of a group to the members similar to it.

    Similar sets differ in size by at most a factor of 1 / SIMILARITY, so an open member meets those of its
    own size class and the two beside it. A class with many members is divided into blocks by hash.
    """
    size = F.octet_length("shingles") / 8
    factor = 1 / SIMILARITY + 1e-6
    sizes = sets.select("id", F.floor(F.log(size) / math.log(factor)).cast("int").alias("size_class"))
    groups = members.groupBy("group").agg(F.max("open").alias("any"), F.count("*").alias("n")).where("any AND n > 1")
    members = written(members.join(groups.select("group"), "group", "left_semi").join(sizes, "id"), "near-members")
    near = F.explode(F.array(*[F.col("size_class") + d for d in (-1, 0, 1)])).alias("size_class")
    sides = members.where("open").select("group", "size_class", "id", F.lit(True).alias("seeks")).unionByName(
        members.select("group", near, "id", F.lit(False).alias("seeks"))
    )
    # The largest sets that a tile of this class can hold.
    widest = F.pow(F.lit(factor), F.col("size_class") + 2)
    block = F.greatest(F.lit(1.0), F.least(F.lit(float(BLOCK_TEXTS)), BLOCK_SHINGLES / widest))
    blocks = lambda side: F.ceil(F.count_if(side) / F.first(block)).cast("int")
    seeks = F.col("seeks")
    cells = sides.groupBy("group", "size_class").agg(blocks(seeks).alias("rows"), blocks(~seeks).alias("columns"), F.count_if(~seeks).alias("n"))
    cells = written(cells.where("rows > 0 AND n > 1").drop("n"), "near-cells")
    own = F.pmod(F.xxhash64("id"), F.when(seeks, F.col("rows")).otherwise(F.col("columns"))).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.when(seeks, F.col("columns")).otherwise(F.col("rows")) - 1))
    placed = sides.join(cells, ["group", "size_class"]).select("group", "size_class", "id", "seeks", own.alias("own"), met.alias("met"))
    tile = ["group", "size_class", F.when(seeks, F.col("own")).otherwise(F.col("met")).alias("row"), F.when(seeks, F.col("met")).otherwise(F.col("own")).alias("column")]
    tiles = written(placed.select(*tile, "id", "seeks"), "near-tiles").join(sets, "id")
    return written(tiles.groupBy("group", "size_class", "row", "column").applyInArrow(_tile_links, "center long, id long"), "near-tile-links")


def _tile_links(tile: pa.Table) -> pa.Table:
    """Links that join the similar members of a tile: each with the smallest id it is joined to."""
    ids, seeks = tile.column("id").to_numpy(), tile.column("seeks").to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile.column("shingles")]
    rows, columns = np.flatnonzero(seeks), np.flatnonzero(~seeks)
    sizes = np.array([len(x) for x in sets])
    shared = shared_counts([sets[i] for i in rows], [sets[i] for i in columns])
    similar = shared / (sizes[rows][:, None] + sizes[columns] - shared) >= SIMILARITY
    a, b = np.nonzero(similar & (ids[rows][:, None] != ids[columns]))
    a, b = ids[rows[a]], ids[columns[b]]
    known, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    lowest, before = np.arange(len(known)), None
    while not np.array_equal(lowest, before):
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        np.minimum.at(lowest, b, before[a])
        lowest = lowest[lowest]
    joined = lowest != np.arange(len(known))
    return pa.table({"center": known[lowest[joined]], "id": known[joined]}, pa.schema([("center", pa.int64()), ("id", pa.int64())]))


def shared_counts(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``rows`` shares with each set of ``columns``.

    Values in many sets are counted by products of 0/1 matrices, those in few sets pair by pair.
    """
    a, b = np.concatenate(rows), np.concatenate(columns)
    row, column = np.repeat(np.arange(len(rows)), [len(x) for x in rows]), np.repeat(np.arange(len(columns)), [len(x) for x in columns])
    common = np.intersect1d(a, b)
    shared = np.zeros((len(rows), len(columns)))
    if not len(common):
        return shared

    def places(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The owners of each common value, value by value, where they start, and how many they are."""
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        found = common[at] == values
        at, owner = at[found], owner[found]
        counts = np.bincount(at, minlength=len(common))
        return owner[np.argsort(at, kind="stable")], np.cumsum(counts) - counts, counts

    row, row_start, in_rows = places(a, row)
    column, column_start, in_columns = places(b, column)
    pairs = in_rows * in_columns
    frequent = pairs * 400 > shared.size  # from here on a matrix column is cheaper
    for start in range(0, np.count_nonzero(frequent), COLUMNS):
        values = np.flatnonzero(frequent)[start : start + COLUMNS]
        shared += _marks(row, row_start, in_rows, values, len(rows)) @ _marks(column, column_start, in_columns, values, len(columns)).T
    rare = np.flatnonzero(~frequent)
    for values in np.split(rare, np.flatnonzero(np.diff(np.cumsum(pairs[rare]) >> 22)) + 1):
        nth = _counted(pairs[values])
        value = np.repeat(values, pairs[values])
        cell = row[row_start[value] + nth // in_columns[value]] * len(columns) + column[column_start[value] + nth % in_columns[value]]
        shared += np.bincount(cell, minlength=shared.size).reshape(shared.shape)
    return shared


def _counted(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... up to each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _marks(owner: np.ndarray, start: np.ndarray, counts: np.ndarray, values: np.ndarray, sets: int) -> np.ndarray:
    """A 0/1 matrix of which sets have which of ``values``."""
    marks = np.zeros((sets, len(values)), np.float32)
    marks[owner[np.repeat(start[values], counts[values]) + _counted(counts[values])], np.repeat(np.arange(len(values)), counts[values])] = 1
    return marks


def near_duplicate_classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, class_id, class_size and kept.

    A class holds texts joined by links of at least ``SIMILARITY`` between shingle sets, directly or
    through others; class_id is its smallest document id, and that document is the one kept. Case and
    white space don't count. Texts of fewer than five words are one shingle. Texts without words, NULL
    included, form one class. Rows that repeat an id and its text count towards the size.
    """
    source = documents.select(F.col(doc_id).cast("long").alias("id"), text_of(text).alias("text"))
    signed = written(source.mapInArrow(_signed, "id long, key string, shingles long, buckets array<long>"), "near-signatures")
    # Equal texts share a key: one of them stands for all.
    first = written(signed.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "near-texts")
    placed = signed.where("shingles > 0").join(first.select("id"), "id", "left_semi").select("id", F.explode("buckets").alias("bucket"))
    links = similar_links(source, placed)
    components = connected_components(links, "center", "id").withColumnRenamed("vertex", "id")
    classes = first.join(components, "id", "left").select("key", "copies", F.coalesce("component", "id").alias("class_id"))
    sizes = classes.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    classes = written(classes.select("key", "class_id").join(sizes, "class_id"), "near-classes")
    return signed.select("id", "key").join(classes, "key").select(
        F.col("id").alias(doc_id), "class_id", "class_size", (F.col("id") == F.col("class_id")).alias("kept")
    )
