"""Embedding jobs: top pairs by dot product, per-upload pairs, neighbours, labels and duplicates.

Pair rule everywhere: two rows a, b of equal embedding length with a.vec_id < b.vec_id (so rows
sharing an id never pair, and repeated rows pair once per row combination). Rows with a NULL id, a
NULL embedding or a NULL, NaN or infinite element take no part. The score is the dot product
summed left to right in double, not normalised. All scoring goes through the blocked tile plan in
:mod:`tessera.operators.pairs`; the per-tile cut to k rows keeps the shuffle small, and the final
cut is a ``TakeOrderedAndProject`` or a per-group window over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector

from tessera.config import ensure_checkpoint_dir
from tessera.functions.vectors import (
    elements_finite,
    has_non_finite_element,
    has_null_element,
    norm,
    self_dot,
    vector_size,
)
from tessera.operators.components import connected_components
from tessera.operators.ordering import top_k, top_k_per_group, top_k_with_ties
from tessera.sources.sinks import EMPTY_DOCUMENT, json_cells, pack_document
from tessera.operators.pairs import banded_pairs, knn, linked_ids, pairs_by_join, score_histogram, scored_pairs, self_knn

def pair_order():
    """Score descending, then id, then id2: the total order of every top-pairs result."""
    return [F.desc("score"), F.asc("id"), F.asc("id2")]


def similar_pairs(vectors: DataFrame, threshold: float = 0.5, k: int = 100, block_rows: int | None = None) -> DataFrame:
    """The first k pairs above ``threshold`` by score descending, then id, id2."""
    candidates = scored_pairs(vectors, threshold=threshold, k=k, block_rows=block_rows)
    return top_k(candidates, k, pair_order())


def similar_pairs_by_join(vectors: DataFrame, threshold: float = 0.5, k: int = 100) -> DataFrame:
    """The same answer as :func:`similar_pairs` from a plain self-join; for small inputs and checks."""
    pairs = pairs_by_join(vectors).where(F.col("score") > threshold)
    return top_k(pairs, k, pair_order())


def similar_pairs_with_ties(vectors: DataFrame, threshold: float = 0.5, k: int = 100) -> DataFrame:
    """Every pair above ``threshold`` whose rank by descending score is at most k."""
    ensure_checkpoint_dir(vectors.sparkSession)
    candidates = scored_pairs(vectors, threshold=threshold, k=k, ties=True).checkpoint()
    return top_k_with_ties(candidates, k, "score").select("id", "id2", "score", F.col("rank").cast("int"))


def similar_pairs_any(vectors: DataFrame, threshold: float = 0.5, k: int = 100) -> DataFrame:
    """Any k pairs above ``threshold``, in no set order, with exact scores: the quick early answer."""
    candidates = scored_pairs(vectors, threshold=threshold, k=k, single_precision=True)
    return candidates.limit(k)


def approx_similar_pairs(vectors: DataFrame, threshold: float = 0.5, k: int = 100, method: str = "single_precision", **lsh) -> DataFrame:
    """Up to k high-scoring pairs above ``threshold``, each with its exact score; the quick variant.

    ``single_precision`` (default): candidates from float32 matrix products (about twice the speed
    and half the memory of the exact job's) with the margin widened to float32 rounding, so every
    top pair is still found. ``lsh``: only rows sharing a random-hyperplane bucket in some band are
    compared (see :func:`tessera.operators.pairs.banded_pairs`), which avoids comparing every pair
    at very large scale but buckets by angle alone: a high dot product between long vectors at a
    wide angle can be missed, so it suits near-duplicate search over normalised vectors best.
    Scores are exact either way.
    """
    if method == "lsh":
        candidates = banded_pairs(vectors, threshold=threshold, k=k, **lsh)
    else:
        candidates = scored_pairs(vectors, threshold=threshold, k=k, single_precision=True)
    return top_k(candidates, k, pair_order())


def pairs_per_upload(vectors: DataFrame, threshold: float = 0.5, k: int = 100) -> DataFrame:
    """Each upload's first k pairs above ``threshold``, numbered from 1 in ``pos``."""
    candidates = scored_pairs(vectors, keys=["upload_id"], threshold=threshold, k=k)
    ranked = top_k_per_group(candidates, k, ["upload_id"], pair_order())
    return ranked.select("upload_id", "id", "id2", "score", F.col("pos").cast("int"))


def upload_pair_scores(vectors: DataFrame) -> DataFrame:
    """Every pair inside each upload with its score, no threshold."""
    return scored_pairs(vectors, keys=["upload_id"])


def pair_score_histogram(vectors: DataFrame, width: float = 0.1) -> DataFrame:
    """Pairs per score bucket ``floor(score * 10) / 10`` over the whole table."""
    return score_histogram(vectors, width=width)


def pack_pairs_document(vectors: DataFrame, threshold: float = 0.5, k: int = 100) -> DataFrame:
    """Each upload's first k pairs as the service's JSON result document; ``{"data":[]}`` for none."""
    pairs = pairs_per_upload(vectors, threshold, k)
    docs = pack_document(pairs, ["upload_id"], json_cells("id", "id2", "score"))
    uploads = vectors.select("upload_id").distinct()
    return uploads.join(docs, "upload_id", "left").select(
        "upload_id", F.coalesce("document", F.lit(EMPTY_DOCUMENT)).alias("document")
    )


def nearest_neighbors(vectors: DataFrame, k: int = 5) -> DataFrame:
    """For every scorable row, its k best other rows of equal length and another id."""
    found = self_knn(vectors, k=k, payload=["upload_id"])
    return found.select("upload_id", "id", "id2", "score", F.col("rank").cast("int"))


def _usable(vectors: DataFrame) -> DataFrame:
    """Scorable rows with a non-zero norm, as needed for cosine similarity."""
    return vectors.where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & elements_finite("embedding") & (self_dot("embedding") > 0)
    )


def knn_label_vectors(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Predict a label for every unlabelled row by majority of its k most cosine-similar labelled rows."""
    usable = _usable(vectors)
    train = usable.where(F.col("label").isNotNull())
    queries = usable.where(F.col("label").isNull())
    found = knn(queries, train, k=k, payload=["upload_id"], cosine=True, label_col="label")
    votes = found.groupBy("rid", "upload_id", "id", "label2").agg(
        F.count(F.lit(1)).alias("support"), F.max("score").alias("best")
    )
    w = Window.partitionBy("rid").orderBy(F.desc("support"), F.desc("best"), F.asc("label2"))
    winner = votes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return winner.select(
        "upload_id", F.col("id").alias("vec_id"), F.col("label2").alias("predicted"), F.col("support").cast("int")
    )


def duplicate_vector_groups(vectors: DataFrame, min_cosine: float = 0.999) -> DataFrame:
    """Groups of ids linked by cosine >= ``min_cosine``, directly or through chains."""
    edges = linked_ids(_usable(vectors), min_cosine=min_cosine)
    comp = connected_components(edges.select(F.col("id").alias("src"), F.col("id2").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("vec_id"), F.col("component").alias("group_id"), "size")


# ---------------------------------------------------------------------------------------------
# Per-row vector checks
# ---------------------------------------------------------------------------------------------


def vector_validation(vectors: DataFrame) -> DataFrame:
    emb = F.col("embedding")
    status = (
        F.when(F.col("vec_id").isNull(), "null_id")
        .when(emb.isNull(), "null_embedding")
        .when(F.size(emb) == 0, "empty")
        .when(has_null_element(emb), "null_element")
        .when(has_non_finite_element(emb), "non_finite")
        .otherwise("ok")
    )
    staged = vectors.select("upload_id", "vec_id", vector_size(emb).alias("dim"), status.alias("status"), "embedding")
    return staged.select(
        "upload_id", "vec_id", "dim", "status",
        F.when(F.col("status").isin("ok", "empty"), norm("embedding")).alias("norm"),
    )


def vector_dimension_profile(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy(vector_size("embedding").alias("dim")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("vec_id").alias("distinct_ids"),
        F.count_distinct("upload_id").alias("uploads"),
    )


def vector_norms(vectors: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    sd = self_dot("embedding")
    staged = vectors.select("upload_id", "vec_id", sd.alias("self_dot"))
    finite = ~F.isnan("self_dot") & (F.abs("self_dot") != F.lit(float("inf")))
    unit = F.when(F.col("self_dot").isNotNull(), finite & (F.abs(F.col("self_dot") - 1.0) <= tolerance))
    return staged.select("upload_id", "vec_id", "self_dot", unit.alias("unit"))


def vector_elements(vectors: DataFrame) -> DataFrame:
    return vectors.select("upload_id", "vec_id", F.posexplode("embedding").alias("pos", "value")).select(
        "upload_id", "vec_id", F.col("pos").cast("int"), "value"
    )


def vectors_as_ml(vectors: DataFrame) -> DataFrame:
    emb = F.col("embedding")
    safe = F.when(emb.isNotNull() & ~has_null_element(emb), emb)
    return vectors.select("upload_id", "vec_id", F.when(safe.isNotNull(), array_to_vector(safe)).alias("features"))


def bucket_arrays(vectors: DataFrame, buckets: int = 16) -> DataFrame:
    """One sorted array of ids per bucket ``vec_id mod buckets``; NULL ids form bucket NULL."""
    bucket = F.pmod(F.col("vec_id"), F.lit(buckets)).cast("int")
    return vectors.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.struct("vec_id"))).alias("_ids")
    ).select("bucket", "n", F.transform("_ids", lambda s: s["vec_id"]).alias("vec_ids"))


def vec_id_xor_by_upload(vectors: DataFrame) -> DataFrame:
    from tessera.operators.stats import xor_checksum

    return xor_checksum(vectors, "vec_id", ["upload_id"])


def reupload_changes(vectors: DataFrame) -> DataFrame:
    """Ids on two or more rows, with how many distinct embeddings they carried."""
    # Doubles print as the shortest text that reads back to the same bits, so equal text means
    # bit-equal elements; NaN prints as NaN and -0.0 apart from 0.0, as bit equality requires.
    ident = F.to_json(F.col("embedding"))
    rows = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", "upload_id", ident.alias("_version"))
    per_id = rows.groupBy("vec_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("upload_id").alias("uploads"),
        F.count_distinct(F.coalesce("_version", F.lit("null"))).alias("versions"),
    )
    return per_id.where(F.col("rows") >= 2).withColumn("changed", F.col("versions") > 1)
