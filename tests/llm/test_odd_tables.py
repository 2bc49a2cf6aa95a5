"""The corpus operators and the pipeline's stages on tables with repeated ids, odd texts and no rows."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import mixing, near_dedup, quality, secret_scan, token_files
from tessera.llm.queries import tokenizer_text
from tessera.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, slot int, row string, id int, place string"


def table(spark, rows):
    """Documents with columns whose names clash with those the operators add."""
    return spark.createDataFrame([(*r, 1, "x", 2, None) for r in rows], SCHEMA)


def prose(rng, words, prefix="word"):
    return " ".join(f"{prefix}{rng.randrange(500)}" for _ in range(words))


@pytest.fixture(scope="module")
def repeated(spark):
    """Rows repeated in full, ids with two texts, NULLs in every column, and a long text."""
    rng = random.Random(3)
    secret = "first password=abcdefghijkl"  # made up for the test
    rows = [(1, secret, "en", "a")] * 3 + [(2, prose(rng, 90), "en", "a"), (2, prose(rng, 40), None, None), (2, "", "de", "b")]
    rows += [(None, None, None, None), (3, None, "en", "b"), (4, prose(rng, 20_000), "en", "b"), (5, secret, "de", "b")]
    return table(spark, rows).repartition(3)


def test_a_repeated_secret_is_reported_at_its_place(repeated, tmp_path):
    found = secret_scan.secret_report(secret_scan.scan_secrets(repeated, str(tmp_path / "ledger"))).collect()
    assert len(found) == 10
    assert sorted(r["spans"] for r in found if r["doc_id"] in (1, 5)) == ["assign:6:27"] * 4


@pytest.mark.parametrize("by_id", [True, False])
def test_starts_of_repeated_ids_agree_with_the_files(spark, repeated, tmp_path, by_id):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(repeated, path, tokenizer_text(), by_id=by_id)
    stream, wanted = 0, []
    for row in sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: (r["part"], r["place"])):
        wanted.append((stream, len(row["ids"]), row["doc_id"]))
        stream += len(row["ids"])
    assert sorted((r["start"], r["n_tokens"], r["doc_id"]) for r in token_files.token_index(spark, path).collect()) == wanted


def test_no_repeated_document_is_taken_too_often(repeated):
    found = mixing.mixing_report(repeated).collect()
    assert len(found) == 10
    assert all(r["taken"] <= mixing.EPOCHS * r["size"] for r in found)


def test_quality_of_odd_tables(spark, repeated):
    labelled = repeated.withColumn("quality", repeated["doc_id"] % 2)
    columns = ["doc_id", "text_score", "site_score", "score", "keep"]
    for labels in (labelled, labelled.where("quality = 1"), labelled.limit(0)):
        model = quality.fit_quality(labels)
        found = quality.score_quality(repeated, model, "source", "lang")
        assert found.columns == columns and found.count() == 10
        assert all(0 <= r["score"] <= 1 for r in found.collect())
        nothing = quality.score_quality(repeated.limit(0), model, "source", "lang")
        assert nothing.columns == columns and nothing.count() == 0


def test_shared_counts_of_frequent_and_rare_values():
    rng = np.random.default_rng(1)
    for values, width in ((5, 3), (300, 80), (10**9, 80)):
        rows, columns = ([np.unique(rng.zipf(1.3, rng.integers(1, width + 1)) % values) for _ in range(n)] for n in (40, 70))
        wanted = [[len(np.intersect1d(a, b)) for b in columns] for a in rows]
        assert (near_dedup.shared_counts(rows, columns) == wanted).all()


def test_a_family_in_many_tiles_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 30)
    rng = random.Random(7)
    base = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(1, 201):
        words = [w if rng.random() > 0.02 else f"x{i}" for w in base]
        texts[i * 3] = words[: rng.randrange(40, 61)]
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in texts.items()}
    class_of = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8 and class_of[a] != class_of[b]:
                low, high = sorted((class_of[a], class_of[b]))
                class_of = {i: low if c == high else c for i, c in class_of.items()}
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "id long, text string")
    links = near_dedup.similar_links(rows, rows.selectExpr("1L AS bucket", "id"))
    found = {r["vertex"]: r["component"] for r in connected_components(links, "center", "id").collect()}
    assert {i: found.get(i, i) for i in texts} == class_of
    assert len(set(class_of.values())) > 3


def test_pipeline_stages(spark, tmp_path):
    """Each stage on its own: what it must drop goes, clean documents stay, and its columns are those it was given."""
    rng = random.Random(12)
    item = prose(rng, 40, "exam")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(i, prose(rng, 80), "en", "ab"[i % 2]) for i in range(40)]
    copies = [(100 + i, clean[i][1] + " end", "en", "a") for i in range(5)]
    leaks = [(200, prose(rng, 30) + " " + item, "en", "b")]
    odd = [(300, None, None, None), (301, "", "en", "a"), (302, "12 !?", "en", "a"), (303, "日本語 한국어 עברית", None, "b")]
    docs = table(spark, clean + copies + leaks + odd)
    wanted = {
        "language": {r[0] for r in clean + copies + leaks},
        "near duplicates": {r[0] for r in clean + leaks} | {300, 302, 303},  # of texts without words, the first stays
        "benchmark leaks": {r[0] for r in clean + copies + odd},
    }
    for name, stage in corpus_pipeline.STAGES:
        nothing = stage(spark, docs.limit(0), str(tmp_path))
        assert nothing.count() == 0
        found = stage(spark, docs, str(tmp_path))
        if name in wanted:
            assert sorted(r["doc_id"] for r in found.collect()) == sorted(wanted[name])
        if name != "tokens":
            assert found.columns == docs.columns == nothing.columns
    assert found.count() == docs.count()


def test_the_mix_alternates_sources_and_the_token_files_keep_its_order(spark, tmp_path):
    rng = random.Random(13)
    docs = table(spark, [(i, prose(rng, 50), "en", "ab"[i % 2]) for i in range(400)])
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").coalesce(1).cache()
    order = [(r["doc_id"], r["source"]) for r in mixed.collect()]
    shares = [sum(s == "b" for _, s in order[k : k + 60]) / 60 for k in range(0, len(order) - 60, 60)]
    assert all(abs(s - 2 / 3) < 0.15 for s in shares)  # the second source weighs twice the first
    index = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
    assert [r["doc_id"] for r in index] == [i for i, _ in order]
