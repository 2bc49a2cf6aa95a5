"""Compare Spark results with DuckDB results as multisets, with a relative float tolerance."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["position_reports", "report_lines", "routes", "vectors", "vector_batches", "vector_files", "result_posts", "texts"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (datetime.datetime, datetime.date, str)):
        return v
    if hasattr(v, "toArray"):
        return tuple(_norm(x, digits) for x in v.toArray())
    return v


def normalise(rows, digits=9):
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def _close(x, y, abs_tol=1e-9):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=abs_tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, abs_tol) for p, q in zip(x, y))
    return x == y


def _shape(row):
    """The row with every float blanked out: rows that can match must share it."""
    def blank(v):
        if isinstance(v, float) or v in ("NaN", "inf", "-inf"):
            return "<f>"
        if isinstance(v, tuple):
            return tuple(blank(x) for x in v)
        return v
    return repr(tuple(blank(x) for x in row))


def diff(spark_rows, duck_rows, show=5, abs_tol=1e-9):
    """None when the two row lists are equal as multisets, floats within 1e-9 relative (or abs_tol)."""
    a = [tuple(_norm(x, 17) for x in r) for r in spark_rows]
    b = [tuple(_norm(x, 17) for x in r) for r in duck_rows]
    pool = {}
    for r in b:
        pool.setdefault(_shape(r), []).append(r)
    unmatched = []
    for r in a:
        bucket = pool.get(_shape(r), [])
        for i, cand in enumerate(bucket):
            if _close(r, cand, abs_tol):
                bucket.pop(i)
                break
        else:
            unmatched.append(r)
    left = [r for bucket in pool.values() for r in bucket]
    if not unmatched and not left:
        return None
    return (
        f"spark {len(a)} rows, duckdb {len(b)} rows\n"
        f"only in spark: {sorted(unmatched, key=repr)[:show]}\nonly in duckdb: {sorted(left, key=repr)[:show]}"
    )
