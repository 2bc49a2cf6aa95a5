"""Token files: documents as token ids, Simple-8b coded, in ascending order of document id or as given.

A token file set is a Parquet folder with one row per document: ``doc_id``, ``n_tokens``, ``part``
(the writing task), ``place`` (the row's number within its part), ``blocks`` (the first word of each block of 256 ids) and
``words`` (little-endian 64-bit words, see ``simple8b``). Ordered by part and
place, the rows are one long stream of ids; any block can be decoded on its own.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import simple8b
from tessera.llm.common import slices, strings, text_of, written

END_ID = 0
#: Memory for the pieces of text that a worker remembers the ids of, and what a piece takes besides its text.
CACHE_BYTES, PIECE_BYTES = 1 << 26, 150
_ASCII_WORD = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_ASCII_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
#: White space beyond ASCII, as a class for a regular expression.
_WIDE_SPACE = "[" + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]"
#: Texts in which such a character touches other white space are not cut.
UNCUT = rf"{_WIDE_SPACE}([\t-\r ]|{_WIDE_SPACE})|[\t-\r ]{_WIDE_SPACE}"


def cut(texts: pa.StringArray, special: tuple[str, ...] = ()) -> tuple[pa.StringArray, np.ndarray]:
    """Cut texts where byte-level BPE never merges; returns all pieces and their number per text.

    A word takes the one space before it. Of a run of white space before a word, the last character
    stands apart. Punctuation after an ASCII letter or digit starts a piece. Texts that hold one of the tokenizer's ``special`` strings are not cut either.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    edges = offsets - offsets[0]
    space = data == 32
    white = space | ((data >= 9) & (data <= 13))
    start = np.zeros(len(data) + 1, bool)
    start[1:-1] = white[1:] & ~white[:-1] | ~white[1:] & white[:-1] & ~space[:-1]
    before_word = white[:-1] & ~white[1:]
    before_word[edges[(edges > 0) & (edges < len(data))] - 1] = False
    start[:-2] |= before_word
    start[1:-1] |= _ASCII_WORD[data[:-1]] & _ASCII_MARK[data[1:]]
    uncut = pc.match_substring_regex(texts, UNCUT).to_numpy(zero_copy_only=False)
    for string in special:
        uncut = uncut | pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(uncut):
        start[edges[i] : edges[i + 1]] = False
    start[edges] = True
    at = np.flatnonzero(start).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
    return pieces, np.diff(np.searchsorted(at, edges))


class PieceEncoder:
    """Encodes texts piece by piece, asking the tokenizer once for each distinct piece.

    Gives the same ids as encoding the whole text with a byte-level BPE tokenizer, since its own
    splitting also cuts at every border between pieces.
    """

    def __init__(self, spec: str) -> None:
        self.tokenizer = tokenizers.Tokenizer.from_str(spec)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)  # numbers pieces as they are first met
        self.ids = np.zeros(0, np.uint32)
        self.stops = np.zeros(1, np.int64)
        self.held = 0

    def encode(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, each text followed by ``end_id``, and the number of ids of each text."""
        pieces, counts = cut(texts, self.special)
        pieces = pieces.dictionary_encode()
        distinct = strings(pieces.dictionary)
        before = len(self.index)
        known = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))
        new = [distinct[i] for i in np.flatnonzero(known >= before)]
        if new:
            # One call for all of them stays on the task's own core; a batch would start a thread pool.
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))
            self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])
            self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(sizes)])
        flat = known[pieces.indices.to_numpy()]
        size = self.stops[flat + 1] - self.stops[flat]
        total = np.concatenate(([0], np.cumsum(size)))
        lengths = np.diff(total[np.concatenate(([0], np.cumsum(counts)))])
        gather = np.arange(total[-1]) + np.repeat(self.stops[flat] - total[:-1], size)
        ids = np.insert(self.ids[gather], np.cumsum(lengths), end_id)
        self.held += sum(map(len, new)) + PIECE_BYTES * len(new)
        if self.held > CACHE_BYTES:
            self.forget()
        return ids, lengths + 1


@lru_cache(maxsize=1)
def piece_encoder(spec: str) -> PieceEncoder:
    """The worker's encoder, which keeps the pieces it knows for the worker's later tasks."""
    return PieceEncoder(spec)


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID, by_id: bool = True
) -> None:
    """Encode whole texts and write them as token files to the new folder ``path``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. Each document ends with ``end_id``;
    an empty or NULL text is that id alone. Documents are in order of id, and those that repeat an id in
    order of text; with ``by_id`` False they stay in the order of ``documents``, which saves a shuffle.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = piece_encoder(tokenizer), 0
        for rows in slices(batches):
            ids, lengths = encoder.encode(rows.column("text"), end_id)
            words, offsets = simple8b.encode(ids, lengths)
            raw = words.astype("<u8").tobytes()
            block_stops = np.cumsum(-(-lengths // simple8b.BLOCK))
            block_starts = np.concatenate(([0], block_stops[:-1]))
            first = offsets[block_starts]
            last = np.append(first[1:], len(words))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.arange(place, place + rows.num_rows)),
                    pa.array(lengths, pa.int64()),
                    pa.array([offsets[a:b] - offsets[a] for a, b in zip(block_starts, block_stops)], pa.list_(pa.int32())),
                    pa.array([raw[8 * a : 8 * b] for a, b in zip(first, last)], pa.binary()),
                ],
                names=["doc_id", "place", "n_tokens", "blocks", "words"],
            )
            place += rows.num_rows

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), text_of(text).alias("text"))
    if by_id:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        rows.mapInArrow(encoded, "doc_id long, place long, n_tokens long, blocks array<int>, words binary")
        .withColumn("part", F.spark_partition_id())
        .write.parquet(path)
    )


def _stream(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch of token-file rows in one array, and where each document ends."""
    lengths = batch.column("n_tokens").to_numpy()
    raw = batch.column("words").to_pylist()
    first = np.cumsum([0, *map(len, raw)])[:-1] // 8
    offsets = batch.column("blocks")
    blocks = offsets.value_lengths().to_numpy()
    sizes = np.full(blocks.sum(), simple8b.BLOCK)
    sizes[np.cumsum(blocks) - 1] = lengths - (blocks - 1) * simple8b.BLOCK
    starts = offsets.flatten().to_numpy() + np.repeat(first, blocks)
    return simple8b.decode(np.frombuffer(b"".join(raw), "<u8"), starts, sizes), np.cumsum(lengths)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file set with their ids: doc_id, part, place and ids (array<long>)."""

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, stops = _stream(batch)
            lists = pa.ListArray.from_arrays(pa.array([0, *stops], pa.int32()), pa.array(ids.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), batch.column("place"), lists], names=["doc_id", "part", "place", "ids"])

    return spark.read.parquet(path).mapInArrow(decoded, "doc_id long, part int, place long, ids array<long>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the stream, from the files' contents.

    doc_id, start (ids of all documents before it), n_tokens, and ids_crc32, the CRC-32 of its ids as
    little-endian unsigned 32-bit integers. Starts are summed within each part and then shifted by the
    totals of the parts before it, of which there is one row per writing task.
    """

    def checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids, stops = _stream(batch)
                raw, starts = ids.astype("<u4").tobytes(), np.concatenate(([0], stops[:-1]))
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, stops)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("part"), batch.column("place"), pa.array(stops - starts, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "part", "place", "n_tokens", "ids_crc32"],
                )

    rows = written(
        spark.read.parquet(path).mapInArrow(checked, "doc_id long, part int, place long, n_tokens long, ids_crc32 long"), "token-index"
    )
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offsets = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    before = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("before", F.coalesce(before, F.lit(0))).join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
