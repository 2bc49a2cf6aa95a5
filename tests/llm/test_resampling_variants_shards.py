"""Resampling, spelling variants and shards against brute force, on small made-up documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tessera.llm import importance_resampling, sharding, spelling_variants
from tessera.llm.fm_index import near_words

SCHEMA = "doc_id long, text string, lang string, size int, id string, word string, score int, key int, shard string"
STEMS = ["wonderful", "Harbour", "elephant", "naïveté", "quarrels", "mountains", "straße", "zebra", "umbrella"]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, copies, a long text, ones without words, NULLs and repeated rows."""
    rng = random.Random(7)
    prose = [" ".join(rng.choice(STEMS) for _ in range(rng.randint(5, 60))) for _ in range(60)]
    odd = [None, "", "\n\t", "!!!", "one", "a" * 5000, "日本 \U0001f600 x", " ".join(STEMS * 4000)]
    texts = prose + prose[:10] * 3 + odd
    return [*enumerate(texts), (3, prose[3]), (3, prose[3]), (None, prose[4])]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The rows with columns whose names clash with those the operators add."""
    return spark.createDataFrame([(i, t, "en", 1, "x", None, 5, 6, "s") for i, t in rows], SCHEMA).repartition(6)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_ranks_as_a_full_sort_does(spark, rows, documents, longest):
    targets = ["Elephant zebra straße", "zebra zebra", None, ""]
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    got = importance_resampling.resample_towards(documents, target, percent=30, longest=longest).collect()

    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t))
    joined = lambda ws: [" ".join(ws[i : i + n]) for n in range(1, longest + 1) for i in range(len(ws) - n + 1)]
    runs = lambda t: joined(words(t))
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    corpus = Counter(bucket(f) for _, t in rows for f in runs(t))
    wanted = Counter(bucket(f) for t in targets for f in runs(t))
    in_corpus, in_target = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * in_corpus / ((corpus[b] + 1) * in_target)))
    scored = []
    for i, t in rows:
        weight = sum(gain(bucket(f)) for f in runs(t))
        seeded = "2024" if i is None else f"2024:{i}"
        uniform = (int(hashlib.sha256(seeded.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((i, len(runs(t)), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), len(words(t)) >= 20))
    order = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = [(*r[:4], k + 1) for k, r in enumerate(order[: 30 * len(order) // 100])]
    assert sorted((tuple(r) for r in got if r["rank"]), key=lambda r: r[4]) == drawn
    assert Counter(tuple(r)[:4] for r in got) == Counter(r[:4] for r in scored)


def test_resampling_merges_segments_exactly(spark):
    """Many equal scores, and more rows than there are segments."""
    rng = random.Random(1)
    made = [(i, rng.randint(0, 50), rng.random() < 0.8) for i in range(5000)]
    scored = spark.createDataFrame(made, "id long, score long, fit boolean").repartition(7)
    ranked = importance_resampling.rank_highest(scored, 1234, importance_resampling.F.col("fit")).collect()
    order = sorted((r for r in made if r[2]), key=lambda r: (-r[1], r[0]))[:1234]
    assert {r["id"]: r["rank"] for r in ranked if r["rank"]} == {r[0]: k + 1 for k, r in enumerate(order)}
    assert len(ranked) == 5000


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_fm_index_finds_every_word_one_edit_apart():
    rng = random.Random(3)
    for letters, longest in (("ab", 12), ("abcé", 6), ("a", 40), ("abÿ", 90)):
        words = sorted({"".join(rng.choice(letters) for _ in range(rng.randint(1, longest))) for _ in range(60)})
        words += sorted({w[: len(w) // 2] + "b" + w[len(w) // 2 :] for w in words} - set(words))
        found = set()
        for from_end in (False, True):
            found |= {(words[a], words[b]) for a, b in zip(*near_words(words, words, from_end))}
        assert found == {(a, b) for a in words for b in words if one_edit_apart(a, b)}
    assert len(near_words([], ["a"], False)[0]) == len(near_words(["a"], [], True)[0]) == 0


@pytest.mark.parametrize("indexed", [16_000, 3])
def test_spelling_variants_equal_brute_force(documents, rows, monkeypatch, indexed):
    """With three words to an index, every half that words share is split over shards."""
    monkeypatch.setattr(spelling_variants, "INDEXED", indexed)
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants.corpus_variants(documents, misspell_every=7).collect()}
    counts = Counter()
    for i, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(word)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            counts[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 7 == 0 else word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    forms = {w: f for w, f in best.items() if counts[f] >= 10 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    assert forms
    assert got == {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_forms_are_followed_to_the_last(spark):
    """A made-up chain of ever more frequent words, one edit apart each."""
    chain = [("aaaaaaa" + "b" * k, 2 * 10**k) for k in range(8)]
    got = spelling_variants.spelling_variants(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r["root"] for r in got} == {chain[-1][0]}


def test_shards_are_level_and_keep_equal_texts_together(documents, rows):
    got = sharding.assign_shards(documents, shards=3).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        shards[r["text_key"]].add(r["shard"])
    assert set(slots) <= {0, 1, 2} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The one text that is larger than a shard has a single row, so no group is divided.
    assert all(len(s) == 1 for s in shards.values())


def test_a_group_larger_than_a_shard_is_subdivided(spark):
    rng = random.Random(2)
    texts = ["the same text again"] * 3000 + ["another copied text"] * 300 + [f"text {i} {'x' * rng.randint(0, 40)}" for i in range(4000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = sharding.assign_shards(frame, shards=8).collect()
    sizes, shards = Counter(), defaultdict(set)
    for r in got:
        sizes[r["shard"]] += r["size"]
        shards[texts[r["doc_id"]]].add(r["shard"])
    assert len(got) == len(texts) and len(sizes) == 8
    assert max(sizes.values()) < 1.02 * sum(sizes.values()) / 8
    assert [t for t, s in shards.items() if len(s) > 1] == ["the same text again"]


def test_written_shards_hold_every_row(spark, documents, tmp_path):
    assigned = sharding.assign_shards(documents, shards=3).persist()
    folder = str(tmp_path / "shards")
    renamed = documents.drop("shard")
    sharding.write_shards(renamed, assigned, folder)
    back = spark.read.parquet(folder)
    assert Counter(map(tuple, back.select(renamed.columns).collect())) == Counter(map(tuple, renamed.collect()))


def test_empty_tables_give_empty_results(nothing):
    assert importance_resampling.resample_towards(nothing, nothing).count() == 0
    assert spelling_variants.corpus_variants(nothing).count() == 0
    assert sharding.assign_shards(nothing).count() == 0
