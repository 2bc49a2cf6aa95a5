"""Group the spelling variants of a corpus's vocabulary.

Words are near if they differ by one inserted, deleted or replaced letter. A word's form is its most
frequent near word, if that is at least ten times as frequent; following forms leads to the root.

Near words agree in one half of the word, so the vocabulary is split by halves: words that share a half
meet in one shard, where an FM-index finds those that differ by one edit in the other half. A half that
very many words share is indexed in several shards, and its words are looked up in each.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.config import default_parallelism
from tessera.llm.common import text_of, written
from tessera.llm.fm_index import near_words

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: About this many words are in one index.
INDEXED = 16_000
#: A form is at least this many times as frequent as its variant.
DOMINANCE = 10


def words_of(text: str = "text") -> Column:
    """Stretches of Latin letters with A-Z in lower case."""
    lowered = F.translate(text_of(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))


def misspell(word: Column, doc_id: Column, every: int) -> Column:
    """The word, without one of its letters where a checksum of id and word is divisible by ``every``.

    Known misspellings, to measure on real text how well variants are found.
    """
    checksum = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), word).cast("binary"))
    at = (checksum % F.length(word)).cast("int")
    without = F.concat(F.substr(word, F.lit(1), at), F.substr(word, at + 2))
    return F.when(checksum % every == 0, without).otherwise(word)


def vocabulary(words: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct words (column ``word``) of a length and frequency, with their number n."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _by_halves(words: DataFrame) -> DataFrame:
    """Each word under every half by which a word of its own or a neighbouring length may look for it.

    ``asks`` marks the halves of the word itself, under which it looks for others.
    """
    size = F.length("word")
    first = F.array_distinct(F.transform(F.array(size - 1, size, size + 1), lambda n: F.floor(n / 2).cast("int")))
    second = F.array_distinct(F.transform(F.array(size - 1, size, size + 1), lambda n: F.ceil(n / 2).cast("int")))
    starts = F.transform(first, lambda n: F.struct(F.lit(False).alias("from_end"), F.substr("word", F.lit(1), n).alias("half"), (n == F.floor(size / 2)).alias("asks")))
    ends = F.transform(second, lambda n: F.struct(F.lit(True).alias("from_end"), F.substr("word", F.greatest(size - n + 1, F.lit(1)), n).alias("half"), (n == F.ceil(size / 2)).alias("asks")))
    return words.select("word", "n", F.explode(F.concat(starts, ends)).alias("key")).select("word", "n", "key.*")


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of near words, in both directions.

    ``words`` (word, n) holds distinct words and is read several times, so it should be a stored table.
    """
    spark = words.sparkSession
    halves = _by_halves(words)
    shared = halves.groupBy("from_end", "half").agg(F.ceil(F.count("*") / INDEXED).cast("int").alias("parts")).where("parts > 1")
    shared = written(shared, "shared-halves")
    shards = max(1, words.count() * 4 // INDEXED)
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    parts = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    placed = (
        halves.join(shared, ["from_end", "half"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("*", own.alias("own"), F.explode(parts).alias("part"))
        .select("from_end", F.pmod(F.xxhash64("half", "part"), F.lit(shards)).alias("shard"), "word", "n", "asks", (F.col("part") == F.col("own")).alias("held"))
    )

    def search(shard: pa.Table) -> pa.Table:
        from_end = shard.column("from_end")[0].as_py()
        indexed = shard.filter(shard.column("held")).group_by("word").aggregate([("n", "max")])
        asking = shard.filter(shard.column("asks")).column("word").unique()
        query, found = near_words(indexed.column("word").to_pylist(), asking.to_pylist(), from_end)
        near = indexed.take(pa.array(found))
        return pa.table({"word": asking.take(pa.array(query)), "near": near.column("word"), "near_n": near.column("n_max")})

    tasks = min(shards, 8 * default_parallelism(spark))
    found = placed.repartition(tasks, "from_end", "shard").groupBy("from_end", "shard").applyInArrow(search, "word string, near string, near_n long")
    return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): each round doubles the steps taken, and frequencies bound them.

    A form is ``DOMINANCE`` times as frequent as its variant, so there are at most 18 steps.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    for _ in range(5):
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        further = reached.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved"))
        further = written(further, "spelling-roots")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return reached


def spelling_variants(words: DataFrame) -> DataFrame:
    """Per word of a vocabulary (word, n): form, root, n, n_near and form_n.

    Without a form, form and form_n are NULL and the root is the word itself. Of equally frequent near
    words the first in code-point order counts.
    """
    words = written(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = words.join(near, "word", "left").withColumn("form_n", -F.col("best.rank"))
    dominated = F.col("form_n") >= DOMINANCE * F.col("n")
    judged = written(
        judged.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(dominated, F.col("best.form")).alias("form"), F.when(dominated, F.col("form_n")).alias("form_n")),
        "spelling-forms",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", misspell_every: int = 0) -> DataFrame:
    """Spelling variants among the words of all documents.

    NULL texts have no words; rows that repeat an id count like any others. With ``misspell_every`` set,
    one in so many words of a document loses a letter first, see :func:`misspell`.
    """
    words = documents.select(F.col(doc_id).alias("id"), F.explode(words_of(text)).alias("word"))
    if misspell_every:
        words = words.select(misspell(F.col("word"), F.coalesce(F.col("id").cast("string"), F.lit("")), misspell_every).alias("word"))
    return spelling_variants(vocabulary(words.select("word")))
