"""Jobs whose answer SQL cannot state simply, checked against brute force in Python on real tables."""

import json
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from tessera import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _vectors(tables_dir):
    path = os.path.join(tables_dir, "vectors.parquet")
    return duckdb.sql(f"SELECT upload_id, vec_id, embedding, label FROM '{path}'").fetchall()


def _usable(rows):
    out = []
    for upload, vid, emb, label in rows:
        if vid is None or emb is None or any(x is None or not math.isfinite(x) for x in emb):
            continue
        sd = 0.0
        for x in emb:
            sd += x * x
        if sd > 0:
            out.append((upload, vid, emb, label, math.sqrt(sd)))
    return out


def _dot(a, b):
    acc = 0.0
    for x, y in zip(a, b):
        acc += x * y
    return acc


def test_knn_labels(spark, tables_dir):
    rows = _usable(_vectors(tables_dir))
    train = [r for r in rows if r[3] is not None]
    want = Counter()
    for q in rows:
        if q[3] is not None:
            continue
        cands = sorted(
            ((-_dot(q[2], t[2]) / (q[4] * t[4]), t[1], t[3]) for t in train if t[1] != q[1] and len(t[2]) == len(q[2])),
        )[:10]
        if not cands:
            continue
        votes = defaultdict(lambda: [0, -2.0])
        for negcos, _, label in cands:
            votes[label][0] += 1
            votes[label][1] = max(votes[label][1], -negcos)
        best = sorted(votes.items(), key=lambda kv: (-kv[1][0], -kv[1][1], kv[0]))[0]
        want[(q[0], q[1], best[0], best[1][0])] += 1
    got = Counter((r.upload_id, r.vec_id, r.predicted, r.support) for r in jobs.knn_label_vectors(spark, tables_dir).collect())
    assert got == want


def test_duplicate_groups(spark, tables_dir):
    rows = _usable(_vectors(tables_dir))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1 :]:
            if a[1] != b[1] and len(a[2]) == len(b[2]) and _dot(a[2], b[2]) / (a[4] * b[4]) >= 0.999:
                ra, rb = find(a[1]), find(b[1])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for v in list(parent):
        members[find(v)].add(v)
    want = sorted((v, min(g), len(g)) for g in members.values() if len(g) > 1 for v in g)
    got = sorted((r.vec_id, r.group_id, r.size) for r in jobs.duplicate_vector_groups(spark, tables_dir).collect())
    assert got == want


def test_approx_distinct_vehicles_within_error(spark, tables_dir):
    path = os.path.join(tables_dir, "position_reports.parquet")
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in duckdb.sql(
            f"""SELECT inferred_route_id, CAST(time_received AS DATE), count(DISTINCT vehicle_id) FROM '{path}'
            WHERE latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180
              AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0)
              AND time_received IS NOT NULL AND inferred_route_id IS NOT NULL GROUP BY 1, 2"""
        ).fetchall()
    )
    got = {(r.route_id, r.report_date): r.vehicles for r in jobs.approx_distinct_vehicles(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.99 * len(exact)
    assert all(abs(got[k] - exact[k]) <= max(0.2 * exact[k], 2) for k in exact)


def test_approx_quantiles_within_rank_error(spark, tables_dir):
    path = os.path.join(tables_dir, "position_reports.parquet")
    values = defaultdict(list)
    for route, d in duckdb.sql(f"SELECT inferred_route_id, distance_along_trip FROM '{path}' WHERE distance_along_trip IS NOT NULL").fetchall():
        values[route].append(d)
    got = {r.route_id: r for r in jobs.approx_distance_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for route, vs in values.items():
        n = len(vs)
        for q, v in ((0.5, got[route].p50), (0.9, got[route].p90), (0.99, got[route].p99)):
            le = sum(x <= v for x in vs) / n
            lt = sum(x < v for x in vs) / n
            assert lt - 0.01 <= q <= le + 0.01


def test_pack_document_matches_pairs(spark, tables_dir):
    pairs = defaultdict(list)
    for r in jobs.pairs_per_upload(spark, tables_dir).collect():
        pairs[r.upload_id].append((r.pos, [r.id, r.id2, r.score]))
    docs = {r.upload_id: json.loads(r.document) for r in jobs.pack_pairs_document(spark, tables_dir).collect()}
    uploads = {r[0] for r in _vectors(tables_dir)}
    assert set(docs) == uploads
    for upload, doc in docs.items():
        assert doc == {"data": [v for _, v in sorted(pairs.get(upload, []))]}
        assert all(isinstance(v[0], int) and isinstance(v[1], int) for v in doc["data"])


def _decode_upload(encoding, body):
    """Valid records of one upload body, decoded with Python's JSON parser."""

    def valid(rec):
        if not isinstance(rec, dict):
            return None
        i, e = rec.get("id"), rec.get("embedding")
        if type(i) is not int or not -(2**63) <= i < 2**63:
            return None
        if not isinstance(e, list) or not e or any(type(x) not in (int, float) for x in e):
            return None
        return i, [float(x) for x in e]

    recs = []
    if encoding == "lines":
        for line in body.split("\n"):
            line = line.rstrip("\r")
            if not line.strip():
                continue
            try:
                recs.append(json.loads(line))
            except ValueError:
                continue
    elif encoding in ("array", "multiline"):
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        if isinstance(doc, list):
            recs = doc
    return [v for v in map(valid, recs) if v is not None]


def test_upload_pairs_match_python_decoding(spark, tables_dir):
    path = os.path.join(tables_dir, "vector_files.parquet")
    want = []
    for upload, encoding, body in duckdb.sql(f"SELECT upload_id, encoding, body FROM '{path}'").fetchall():
        recs = _decode_upload(encoding, body)
        found = []
        for i, (ia, ea) in enumerate(recs):
            for ib, eb in recs[i + 1 :]:
                a, b = ((ia, ea), (ib, eb)) if ia < ib else ((ib, eb), (ia, ea))
                if a[0] != b[0] and len(ea) == len(eb):
                    s = _dot(a[1], b[1])
                    if s > 0.5:
                        found.append((-s, a[0], b[0]))
        for pos, (negs, x, y) in enumerate(sorted(found)[:100], start=1):
            want.append((upload, x, y, round(-negs, 9), pos))
    got = [(r.upload_id, r.id, r.id2, round(r.score, 9), r.pos) for r in jobs.upload_similar_pairs(spark, tables_dir).collect()]
    assert sorted(got) == sorted(want)


def _qualifying(tables_dir):
    rows = [r for r in _vectors(tables_dir) if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    out = Counter()
    for i, a in enumerate(rows):
        for b in rows[i + 1 :]:
            x, y = (a, b) if a[1] < b[1] else (b, a)
            if x[1] != y[1] and len(x[2]) == len(y[2]):
                s = _dot(x[2], y[2])
                if s > 0.5:
                    out[(x[1], y[1], round(s, 9))] += 1
    return out


def test_any_and_approx_pairs_are_sub_multisets(spark, tables_dir):
    q = _qualifying(tables_dir)
    exact = [(r.id, r.id2, round(r.score, 9)) for r in jobs.similar_pairs(spark, tables_dir).collect()]
    for name in ("similar_pairs_any", "approx_similar_pairs"):
        got = Counter((r.id, r.id2, round(r.score, 9)) for r in getattr(jobs, name)(spark, tables_dir).collect())
        assert sum(got.values()) == min(100, sum(q.values()))
        assert all(q[k] >= n for k, n in got.items())
    approx = Counter((r.id, r.id2, round(r.score, 9)) for r in jobs.approx_similar_pairs(spark, tables_dir).collect())
    found = sum(min(n, approx[k]) for k, n in Counter(exact).items())
    assert found >= (len(exact) if len(exact) < 10 else 0.9 * len(exact))


def test_preview_is_a_sub_multiset(spark, tables_dir):
    path = os.path.join(tables_dir, "position_reports.parquet")
    rows = Counter(repr(tuple(r)) for r in duckdb.sql(f"SELECT * FROM '{path}'").fetchall())
    got = Counter(repr(tuple(r)) for r in jobs.report_preview(spark, tables_dir).collect())
    assert sum(got.values()) == min(20, sum(rows.values()))
    assert all(rows[k] >= n for k, n in got.items())
