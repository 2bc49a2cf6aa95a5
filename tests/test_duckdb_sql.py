"""Every job that has DuckDB SQL returns the same rows as DuckDB does on the same tables."""

import os

import pytest

from tessera import jobs
from tessera.plans import duckdb_sql

from compare import diff, duckdb_rows

NAMES = sorted(duckdb_sql.all_queries())

# Great-circle lengths differ in the last bits between the two engines' sine and cosine; the job
# reports millimetres, so a sum right at a rounding boundary may land a millimetre apart.
ABS_TOL = {"vehicle_daily_distance": 1e-3}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, tables_dir).collect()
    want = duckdb_rows(tables_dir, duckdb_sql.query(name))
    problem = diff(got, want, abs_tol=ABS_TOL.get(name, 1e-9))
    assert problem is None, problem


TIME_JOBS = ["hourly_route_counts", "late_reports", "vehicle_track_gaps", "vehicle_speed_outliers", "position_report_load"]
