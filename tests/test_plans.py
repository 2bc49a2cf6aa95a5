"""Physical plans: top-k, rank limits, pushdown, pruning, and no Python where none is needed."""

import re



from tessera.plans import reports as R
from tessera.plans import similarity as S
from tessera.plans import texts as X
from tessera.sources import tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_pairs_plan_as_take_ordered(spark, sf001):
    p = plan(S.similar_pairs(tables.vectors(spark, sf001)))
    assert "TakeOrderedAndProject" in p and "FlatMapGroupsInPandas" in p


def test_only_the_first_rows_reach_the_single_ranking_task(spark, sf001):
    p = S.similar_pairs_with_ties(tables.vectors(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    # Plans print from the top, so the limit below the window comes after it.
    assert p.count("Window [") == 1 and "GlobalLimit 100" in p.split("Window [")[1]


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = R.farthest_reports(tables.position_reports(spark, sf001))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(distance_along_trip)]" in p
    assert "ReadSchema: struct<source_file:string,line_no:bigint,vehicle_id:string,distance_along_trip:double>" in p


def test_text_and_report_functions_stay_in_the_jvm(spark, sf001):
    lines = X.book_lines(tables.texts(spark, sf001))
    for df in [X.reverse_text(lines), X.word_counts(lines), R.hourly_route_counts(tables.position_reports(spark, sf001))]:
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_track_windows_are_partitioned_by_vehicle_and_hour(spark, sf001):
    p = plan(R.vehicle_track_gaps(tables.position_reports(spark, sf001)))
    assert re.search(r"hashpartitioning\(vehicle_id#\d+, _b#\d+", p)
