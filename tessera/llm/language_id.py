"""Language identification with bit-sliced Bloom filters over character trigrams.

One Bloom filter per language, stored side by side: each slot is a mask with one bit per language.
AND-ing a trigram's slots gives at once every language whose filter contains it. A text's trigrams are
counted per language, the counts are corrected for the filters' known rate of false positives, and the
language that knows the largest share of the text wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import slices, strings, text_of
from tessera.llm.word_hashes import mix

UNDETERMINED = "und"
#: Documents per language that the filters are built from, picked by a hash of their id.
SAMPLE = 2_000
#: Trigrams per language in its filter, the most frequent ones.
TRIGRAMS = 5_000
#: A trigram belongs to a language if it is at least this frequent relative to where it is most frequent.
RELATIVE = 0.2
SLOTS, HASHES = 1 << 18, 3


@lru_cache(maxsize=1)
def _fold() -> np.ndarray:
    """For each code point its lower-case letter, or a space for everything that isn't a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], np.uint32)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the trigrams around each letter, where every text starts among them, and letters per text.

    Word borders count as a character.
    """
    points = _fold()[np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "replace"), np.uint32)].astype(np.uint64)
    middle = np.flatnonzero(points[1:-1] != 32) + 1
    hashes = mix((points[middle - 1] << np.uint64(42)) | (points[middle] << np.uint64(21)) | points[middle + 1])
    edges = np.cumsum([1, *(len(t) + 1 for t in texts)])
    places = np.searchsorted(middle, edges)
    return hashes, places[:-1], np.diff(places)


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(20 * k)) % np.uint64(SLOTS)).astype(np.int64) for k in range(HASHES)]


@dataclass(frozen=True)
class LanguageFilters:
    languages: list[str]
    masks: np.ndarray  # slots x words of 64 languages
    false_positives: np.ndarray

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The corrected share of each text's trigrams that each language knows, and its letters."""
        hashes, starts, letters = trigrams(texts)
        known = np.zeros((len(texts), len(self.languages)))
        at = _slots(hashes)
        for word in range(self.masks.shape[1]):
            column = self.masks[:, word]
            found = column[at[0]] & column[at[1]] & column[at[2]]
            for bit in range(min(64, len(self.languages) - 64 * word)):
                hits = np.concatenate(([0], np.cumsum((found >> np.uint64(bit)) & np.uint64(1))))
                known[:, 64 * word + bit] = hits[starts + letters] - hits[starts]
        share = known / np.maximum(letters, 1)[:, None]
        return np.clip((share - self.false_positives) / (1 - self.false_positives), 0, 1), letters


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        hashes, _, letters = trigrams(strings(rows.column("text")))
        languages = rows.column("lang").dictionary_encode()
        code = np.repeat(languages.indices.to_numpy(), letters)
        for i, language in enumerate(languages.dictionary.to_pylist()):
            values, counts = np.unique(hashes[code == i], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(values)), pa.array(values.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"]
            )


def fit_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Build the filters from about ``SAMPLE`` documents of each language; rows without one are left out.

    The result is bounded by the number of languages: only their most frequent trigrams reach the driver.
    """
    rows = labelled.select(F.col(doc_id).alias("id"), text_of(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = rows.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros((SLOTS, 0), np.uint64), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, SAMPLE / sizes[k]))]), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    counts = sample.select("text", "lang").mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    frequency = counts.withColumn("f", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    own = frequency.withColumn("top", F.max("f").over(Window.partitionBy("gram"))).where(F.col("f") >= F.col("top") * RELATIVE)
    ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("f"), "gram")))
    kept = ranked.where(F.col("rank") <= TRIGRAMS).select("lang", "gram").toPandas()

    masks = np.zeros((SLOTS, -(-len(languages) // 64)), np.uint64)
    fill = np.zeros(len(languages))
    for i, language in enumerate(languages):
        grams = kept["gram"].to_numpy()[(kept["lang"] == language).to_numpy()].astype(np.int64).view(np.uint64)
        slots = np.unique(np.concatenate(_slots(grams)))
        masks[slots, i // 64] |= np.uint64(1 << (i % 64))
        fill[i] = len(slots) / SLOTS
    return LanguageFilters(languages, masks, fill**HASHES)


def identify_languages(documents: DataFrame, filters: LanguageFilters, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, lang_pred and score, the share of its trigrams that this language knows.

    A NULL text or one without letters is ``und`` with score 0. Ties go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for rows in slices(batches):
            shares, letters = model.shares(strings(rows.column("text")))
            shares = np.column_stack([shares, np.full(len(letters), -1.0)])
            best = np.where(letters > 0, shares.argmax(axis=1), len(names) - 1)
            score = np.maximum(shares[np.arange(len(best)), best], 0)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(names[best]), pa.array(score)], names=["id", "lang_pred", "score"])

    rows = documents.select(F.col(doc_id).cast("long").alias("id"), text_of(text).alias("text"))
    return rows.mapInArrow(identified, "id long, lang_pred string, score double").withColumnRenamed("id", doc_id)
