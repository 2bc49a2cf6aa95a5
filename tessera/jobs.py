"""Runnable jobs: each takes a SparkSession and the folder holding the shop's tables.

A job reads its tables with explicit schemas, builds its plan from :mod:`tessera.plans`, performs
the writes its purpose calls for (result documents, appended tables, quarantines, snapshots), and
returns the result as a DataFrame for the caller to show, collect or write further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.config import job_dir
from tessera.plans import reports as R
from tessera.plans import similarity as S
from tessera.plans import texts as X
from tessera.sources import sinks, tables

# ---------------------------------------------------------------------------------------------
# Embeddings
# ---------------------------------------------------------------------------------------------


def similar_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.5, k: int = 100) -> DataFrame:
    """The flagship: the k best pairs above ``threshold``, also written as one JSON result document."""
    best = S.similar_pairs(tables.vectors(spark, tables_dir), threshold, k)
    out = job_dir(spark, "similar_pairs", tables_dir)
    pairs = sinks.write_pairs_with_document(best, out, S.pair_order())
    return pairs.orderBy(*S.pair_order())


def similar_pairs_any(spark, tables_dir):
    """Any 100 pairs above 0.5, in no set order: a quick answer when the exact top is not needed."""
    return S.similar_pairs_any(tables.vectors(spark, tables_dir))


def similar_pairs_with_ties(spark, tables_dir):
    """Every pair above 0.5 whose rank by descending score is at most 100; equal scores share a rank."""
    return S.similar_pairs_with_ties(tables.vectors(spark, tables_dir))


def approx_similar_pairs(spark, tables_dir):
    """Up to 100 high-scoring pairs above 0.5 from a cheaper single-precision pass, scores exact."""
    return S.approx_similar_pairs(tables.vectors(spark, tables_dir))


def pairs_per_upload(spark, tables_dir):
    """The flagship once per upload, as the service answers each request: its top 100 pairs above 0.5."""
    return S.pairs_per_upload(tables.vectors(spark, tables_dir))


def upload_pair_scores(spark, tables_dir):
    """Every pair inside each upload with its score, no threshold, for duplicate review and score studies."""
    return S.upload_pair_scores(tables.vectors(spark, tables_dir))


def pair_score_histogram(spark, tables_dir):
    """How all pair scores spread over tenths, to choose a threshold before running the top-pairs job."""
    return S.pair_score_histogram(tables.vectors(spark, tables_dir))


def pack_pairs_document(spark, tables_dir):
    """Each upload's top pairs packed as the service's JSON result document, ids kept as integers."""
    return S.pack_pairs_document(tables.vectors(spark, tables_dir))


def nearest_neighbors(spark, tables_dir):
    """For every vector, its five most similar other vectors by dot product: an exact k-NN table."""
    return S.nearest_neighbors(tables.vectors(spark, tables_dir))


def knn_label_vectors(spark, tables_dir):
    """A label for every unlabelled vector from the majority of its ten most cosine-similar labelled ones."""
    return S.knn_label_vectors(tables.vectors(spark, tables_dir))


def duplicate_vector_groups(spark, tables_dir):
    """Near-duplicate vectors (cosine at least 0.999) grouped through chains, one group id per vector."""
    return S.duplicate_vector_groups(tables.vectors(spark, tables_dir))


def vector_validation(spark, tables_dir):
    """The status of every uploaded vector (missing id, missing or empty embedding, bad elements, ok)."""
    return S.vector_validation(tables.vectors(spark, tables_dir))


def vector_dimension_profile(spark, tables_dir):
    """How many vectors, ids and uploads have each length, since only equal lengths are compared."""
    return S.vector_dimension_profile(tables.vectors(spark, tables_dir))


def vector_norms(spark, tables_dir):
    """Each vector's dot product with itself, to find non-unit vectors whose scores can exceed 1."""
    return S.vector_norms(tables.vectors(spark, tables_dir))


def vector_elements(spark, tables_dir):
    """One row per vector element with its position, for element-level checks and joins."""
    return S.vector_elements(tables.vectors(spark, tables_dir))


def vectors_as_ml(spark, tables_dir):
    """Embeddings as dense ML vectors for downstream ML stages, NULL where an element is missing."""
    return S.vectors_as_ml(tables.vectors(spark, tables_dir))


def bucket_arrays(spark, tables_dir):
    """One sorted array of vector ids per bucket vec_id mod 16: gathering each bucket into an array."""
    return S.bucket_arrays(tables.vectors(spark, tables_dir))


def vec_id_xor_by_upload(spark, tables_dir):
    """An XOR checksum of the vector ids of each upload: a fold with one operator for both phases."""
    return S.vec_id_xor_by_upload(tables.vectors(spark, tables_dir))


def upload_duplicate_report(spark, tables_dir):
    """Per upload, the vector ids that came in earlier uploads with an equal or near-equal embedding."""
    from tessera.plans import reuploads

    return reuploads.upload_duplicate_report(tables.vector_batches(spark, tables_dir))


def suspect_labels(spark, tables_dir):
    """Labelled vectors that lie nearer to another label's mean vector; also stores the mean vectors."""
    from tessera.plans import labels

    return labels.suspect_labels_with_centres(tables.vectors(spark, tables_dir), job_dir(spark, "suspect_labels", tables_dir))


def label_model(spark, tables_dir):
    """Labels for unlabelled and held-out vectors from a classifier that is trained once and kept."""
    from tessera.plans import labels

    return labels.label_vectors(tables.vectors(spark, tables_dir), job_dir(spark, "label_model", tables_dir))


def vector_clusters(spark, tables_dir):
    """All embeddings in ten groups of similar ones per length, found without labels; also stores the groups."""
    from tessera.plans import clusters

    return clusters.vector_clusters(tables.vectors(spark, tables_dir), job_dir(spark, "vector_clusters", tables_dir))


def reupload_changes(spark, tables_dir):
    """Vector ids sent more than once, and whether the resent embeddings changed."""
    return S.reupload_changes(tables.vectors(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Position reports
# ---------------------------------------------------------------------------------------------


def _reports(spark, tables_dir):
    return tables.position_reports(spark, tables_dir)


def position_report_rejects(spark, tables_dir):
    """Rows the cleaning step drops, each with the first rule it breaks, for feed-quality follow-up."""
    return R.rejected_reports(_reports(spark, tables_dir))


def report_dedup(spark, tables_dir):
    """One row per report, removing copies from files loaded twice and from resent reports."""
    return R.dedup_reports(_reports(spark, tables_dir))


def daily_vehicle_summary(spark, tables_dir):
    """Per vehicle and day: distinct reports, first and last report time, and routes served."""
    return R.daily_vehicle_summary(_reports(spark, tables_dir))


def route_daily_summary(spark, tables_dir):
    """Per route and day: distinct reports, vehicles and trips, for service monitoring."""
    return R.route_daily_summary(_reports(spark, tables_dir))


def hourly_route_counts(spark, tables_dir):
    """Per route and hour: distinct reports and active vehicles after cleaning."""
    return R.hourly_route_counts(_reports(spark, tables_dir))


def grid_cell_counts(spark, tables_dir):
    """A daily heat map: distinct reports and vehicles per 0.01-degree grid cell."""
    return R.grid_cell_counts(_reports(spark, tables_dir))


def stuck_vehicles(spark, tables_dir):
    """Vehicle-days with many reports from very few spots, like a parked bus with a live transmitter."""
    return R.stuck_vehicles(_reports(spark, tables_dir))


def route_bounding_boxes(spark, tables_dir):
    """The bounding box of each route's valid positions."""
    return R.route_bounding_boxes(_reports(spark, tables_dir))


def route_phase_mix(spark, tables_dir):
    """The mix of inferred phases on each route, as counts and shares."""
    return R.route_phase_mix(_reports(spark, tables_dir))


def depot_daily_reports(spark, tables_dir):
    """Reports per depot and day through the route list, routes listed twice counted once."""
    return R.depot_daily_reports(_reports(spark, tables_dir), tables.routes(spark, tables_dir))


def feed_file_summary(spark, tables_dir):
    """A quality report per loaded feed file: rows, reports, vehicles, time range, late and rejected rows."""
    return R.feed_file_summary(_reports(spark, tables_dir))


def late_reports(spark, tables_dir):
    """Reports received before the day named in their feed file, with how many hours late they are."""
    return R.late_reports(_reports(spark, tables_dir))


def distance_summary(spark, tables_dir):
    """Collection statistics of distance along trip over the whole table (population variance)."""
    return R.distance_summary(_reports(spark, tables_dir))


def distance_summary_by_route(spark, tables_dir):
    """The same statistics per route, to compare routes."""
    return R.distance_summary_by_route(_reports(spark, tables_dir))


def route_skew_profile(spark, tables_dir):
    """How reports spread over routes: each route's rows, share and rank, a skew report."""
    return R.route_skew_profile(_reports(spark, tables_dir))


def approx_distinct_vehicles(spark, tables_dir):
    """Approximate distinct vehicles per route and day, cheap enough for the whole feed history."""
    return R.approx_distinct_vehicles(_reports(spark, tables_dir))


def approx_distance_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile of distance along trip per route."""
    return R.approx_distance_quantiles(_reports(spark, tables_dir))


def last_position_by_vehicle(spark, tables_dir):
    """Each vehicle's latest valid position; the last report wins."""
    return R.last_position_by_vehicle(_reports(spark, tables_dir))


def first_report_per_file(spark, tables_dir):
    """The first data line of every feed file."""
    return R.first_report_per_file(_reports(spark, tables_dir))


def reports_by_vehicle(spark, tables_dir):
    """Each vehicle's reports as one time-ordered track, duplicates kept, for replay."""
    return R.reports_by_vehicle(_reports(spark, tables_dir))


def reports_with_routes(spark, tables_dir):
    """Reports joined to the route list by route id, NULL matching NULL and repeated keys multiplying."""
    return R.reports_with_routes(_reports(spark, tables_dir), tables.routes(spark, tables_dir))


def farthest_reports(spark, tables_dir):
    """The 100 reports farthest along their trips."""
    return R.farthest_reports(_reports(spark, tables_dir))


def report_preview(spark, tables_dir):
    """Any twenty reports, as a quick look at the data."""
    return R.report_preview(_reports(spark, tables_dir))


def vehicle_track_gaps(spark, tables_dir):
    """Silences in each vehicle's track: consecutive distinct times more than ten minutes apart."""
    return R.vehicle_track_gaps(_reports(spark, tables_dir))


def vehicle_speed_outliers(spark, tables_dir):
    """Impossible jumps: consecutive reports of a vehicle implying more than 40 m/s."""
    return R.vehicle_speed_outliers(_reports(spark, tables_dir))


def vehicle_route_changes(spark, tables_dir):
    """When each vehicle switched from one inferred route to another."""
    return R.vehicle_route_changes(_reports(spark, tables_dir))


def sum_count_by_vehicle(spark, tables_dir):
    """Per vehicle the (sum, count) of distances, run as a two-phase user-defined aggregate."""
    return R.sum_count_by_vehicle(_reports(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Books
# ---------------------------------------------------------------------------------------------


def _lines(spark, tables_dir):
    return X.book_lines(tables.texts(spark, tables_dir))


def chapter_table(spark, tables_dir):
    """Per book, the chapters between consecutive headings, with first and end line and the count."""
    return X.chapter_table(_lines(spark, tables_dir))


def chapter_keywords(spark, tables_dir):
    """A subject index: the ten words that most set each chapter apart from its book's other chapters."""
    return X.chapter_keywords(_lines(spark, tables_dir))


def normalized_lines(spark, tables_dir):
    """Every line in Unicode Normalization Form C, so that equal-looking text compares equal."""
    return X.each_line(_lines(spark, tables_dir))


def chapter_word_counts(spark, tables_dir):
    """The size of every chapter in lines and words."""
    return X.chapter_word_counts(_lines(spark, tables_dir))


def corpus_line_index(spark, tables_dir):
    """A gapless 0-based index over every line of every book, like numbering one long file."""
    return X.corpus_line_index(_lines(spark, tables_dir))


def word_counts(spark, tables_dir):
    """How often each word occurs across all books, words split on single spaces."""
    return X.word_counts(_lines(spark, tables_dir))


def word_counts_by_text(spark, tables_dir):
    """Word frequencies within each book, for comparing vocabularies."""
    return X.word_counts_by_text(_lines(spark, tables_dir))


def text_stats(spark, tables_dir):
    """A profile of each book: lines, blank lines, headings, words and the longest line."""
    texts = tables.texts(spark, tables_dir)
    return X.text_stats(texts, X.book_lines(texts))


def text_head(spark, tables_dir):
    """The first ten lines of each book."""
    return X.text_head(_lines(spark, tables_dir))


def repeated_lines(spark, tables_dir):
    """Boilerplate detection: trimmed lines of 20 or more characters found in two or more books."""
    return X.repeated_lines(_lines(spark, tables_dir))


def zip_text_lines(spark, tables_dir):
    """The i-th corpus line beside the i-th reversed line, paired by position alone."""
    return X.zip_text_lines(_lines(spark, tables_dir))


def chapter_index(spark, tables_dir):
    """Every heading line of every book with its 0-based line number."""
    return X.chapter_index(_lines(spark, tables_dir))


def reverse_text(spark, tables_dir):
    """Every line with each word spelled backwards, word order kept."""
    return X.reverse_text(_lines(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Feed ETL and stored tables
# ---------------------------------------------------------------------------------------------


def position_report_load(spark, tables_dir):
    """Parse the raw feed files, clean and bucket them, and append them once to the reports table."""
    from tessera.plans import etl

    out = job_dir(spark, "position_report_load", tables_dir)
    return etl.load_feed_lines(tables.report_lines(spark, tables_dir), out)


def report_line_rejects(spark, tables_dir):
    """The feed parser's quarantine: every raw line that cannot be read as a report, with the reason."""
    from tessera.sources.feed import rejected_lines

    return rejected_lines(tables.report_lines(spark, tables_dir))


def union_report_feeds(spark, tables_dir):
    """Typed reports (side 1) and the parsed raw feed (side 2) in one bag union."""
    from pyspark.sql import functions as F

    from tessera.sources.feed import parsed_reports
    from tessera.sources.tables import REPORT_COLUMNS

    typed = _reports(spark, tables_dir).select(F.lit(1).alias("side"), *REPORT_COLUMNS)
    parsed = parsed_reports(tables.report_lines(spark, tables_dir)).select(F.lit(2).alias("side"), *REPORT_COLUMNS)
    return typed.unionByName(parsed)


def position_report_clean(spark, tables_dir):
    """Clean and bucket typed reports and append them, once, to the clean reports table."""
    from tessera.plans import etl

    out = job_dir(spark, "position_report_clean", tables_dir)
    return etl.append_clean_reports(_reports(spark, tables_dir), out)


def report_partitioned_write(spark, tables_dir):
    """Clean reports written by report date, where rewriting a day replaces only that day."""
    import os

    from tessera.plans import etl

    out = os.path.join(job_dir(spark, "report_partitioned_write", tables_dir), "reports_by_date")
    return etl.write_by_report_date(_reports(spark, tables_dir), out)


def vehicle_last_position_upsert(spark, tables_dir):
    """A current-position table merged one feed file at a time, safe to rerun and resume."""
    from tessera.plans import etl

    out = job_dir(spark, "vehicle_last_position_upsert", tables_dir)
    return etl.upsert_positions_by_file(_reports(spark, tables_dir), out)


# ---------------------------------------------------------------------------------------------
# Result relay and upload requests
# ---------------------------------------------------------------------------------------------


def result_relay(spark, tables_dir):
    """The relay: unpack posted result documents and archive one snapshot per epoch second."""
    from tessera.plans import relay

    out = job_dir(spark, "result_relay", tables_dir)
    return relay.archive(tables.result_posts(spark, tables_dir), out)


def result_post_rejects(spark, tables_dir):
    """The relay's quarantine: posted bodies that cannot be unpacked, with the reason."""
    from tessera.plans import relay

    return relay.rejected_posts(tables.result_posts(spark, tables_dir))


def upload_similar_pairs(spark, tables_dir):
    """The request path: decode raw upload files, quarantine bad records, top 100 pairs per upload."""
    from tessera.plans import uploads

    out = job_dir(spark, "upload_similar_pairs", tables_dir)
    return uploads.serve_uploads(tables.vector_files(spark, tables_dir), out)


def vehicle_daily_distance(spark, tables_dir):
    """Fleet mileage: metres driven per vehicle and day over its de-duplicated clean track."""
    return R.vehicle_daily_distance(_reports(spark, tables_dir))


def observed_stop_times(spark, tables_dir):
    """The timetable that buses keep: days served and first, median and last arrival per trip and stop."""
    from tessera.plans import timetable

    return timetable.observed_stop_times(_reports(spark, tables_dir))


def route_headway_summary(spark, tables_dir):
    """Bunching check: minutes between consecutive vehicle arrivals per route, stop and hour."""
    return R.route_headway_summary(_reports(spark, tables_dir))


def route_stop_map(spark, tables_dir):
    """The stop list that the feed implies: each route's stops in driving order, with distance and place."""
    from tessera.plans import routes

    return routes.route_stop_map(_reports(spark, tables_dir))


def position_repair(spark, tables_dir):
    """Reports whose coordinates were exchanged or in millionths of a degree, put back on their route."""
    from tessera.plans import routes

    return routes.position_repair(_reports(spark, tables_dir), job_dir(spark, "position_repair", tables_dir))
