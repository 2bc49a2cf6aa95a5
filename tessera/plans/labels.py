"""Labels of embeddings: the centre of every label, rows that lie nearer to another one, and a classifier."""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.vectors import dot_ml, elements_finite, norm
from tessera.plans.etl import path_exists

#: Scores closer than this are ties.
TIE = 1e-9


def _finite(vectors: DataFrame) -> DataFrame:
    """Rows with a non-empty embedding of finite numbers."""
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & elements_finite("embedding"))


# ---------------------------------------------------------------------------------------------
# Centres and doubtful labels
# ---------------------------------------------------------------------------------------------


def label_centres(vectors: DataFrame) -> DataFrame:
    """Per label and embedding length: dim, rows and the element-wise mean as a dense ML vector."""
    labelled = _finite(vectors.where("label IS NOT NULL")).withColumn("dim", F.size("embedding"))
    return labelled.groupBy("label", "dim").agg(F.count("*").alias("rows"), Summarizer.mean(array_to_vector("embedding")).alias("centre"))


def suspect_labels(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """Each labelled row beside the label whose centre has the highest dot product with it.

    Of labels within ``TIE`` of the best, the row's own counts, else the smallest. Repeated rows all stay.
    """
    by_length = centres.groupBy("dim").agg(F.sort_array(F.collect_list(F.struct("label", F.struct("centre").alias("at")))).alias("centres"))
    labelled = _finite(vectors.where("label IS NOT NULL")).withColumn("dim", F.size("embedding"))
    row = labelled.select("upload_id", "vec_id", "label", "dim", array_to_vector("embedding").alias("features"))
    score = lambda c: F.struct(c["label"].alias("label"), dot_ml(F.col("features"), c["at"]["centre"]).alias("score"))
    scored = row.join(by_length, "dim").select("upload_id", "vec_id", "label", F.transform("centres", score).alias("scores"))
    best = F.array_max(F.transform("scores", lambda s: s["score"]))
    own = F.get(F.filter("scores", lambda s: s["label"] == F.col("label")), F.lit(0))["score"]
    scored = scored.select("*", best.alias("best_score"), own.alias("own_score"))
    tied = F.filter("scores", lambda s: s["score"] > F.col("best_score") - TIE)
    smallest = F.array_min(F.transform(tied, lambda s: s["label"]))
    best_label = F.when(F.col("own_score") > F.col("best_score") - TIE, F.col("label")).otherwise(smallest)
    judged = scored.withColumn("best_label", best_label)
    return judged.select("upload_id", "vec_id", "label", "own_score", "best_label", "best_score", (F.col("best_label") != F.col("label")).alias("suspect"))


def suspect_labels_with_centres(vectors: DataFrame, out_dir: str) -> DataFrame:
    """Store the centres under ``out_dir`` and judge all labels by the stored ones."""
    path = os.path.join(out_dir, "centres")
    label_centres(vectors).write.mode("overwrite").parquet(path)
    return suspect_labels(vectors, vectors.sparkSession.read.parquet(path))


# ---------------------------------------------------------------------------------------------
# A stored classifier
# ---------------------------------------------------------------------------------------------

LAYOUT = T.StructType(
    [T.StructField("labels", T.ArrayType(T.IntegerType())), T.StructField("lengths", T.ArrayType(T.IntegerType()))]
)


def _held_out() -> Column:
    return F.pmod("vec_id", F.lit(5)) == 0


def _features(lengths: list[int]) -> Column:
    """One vector with a stretch of its own for each embedding length, so one model serves all lengths.

    The embedding, scaled to norm 1, fills the stretch of its length; the rest is 0. An embedding of a length
    that the model doesn't know is all zeros and gets the label that is likeliest without one.
    """
    total, start = sum(lengths), 0
    size = norm("embedding")
    unit = F.transform("embedding", lambda x: F.when(size > 0, x / size).otherwise(0.0))
    vector = F.when(F.lit(False), F.array_repeat(F.lit(0.0), total))
    for length in lengths:
        before, after = F.array_repeat(F.lit(0.0), start), F.array_repeat(F.lit(0.0), total - start - length)
        vector = vector.when(F.size("embedding") == length, F.concat(before, unit, after))
        start += length
    return array_to_vector(vector.otherwise(F.array_repeat(F.lit(0.0), total)))


def train_label_model(vectors: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression on the labelled rows that aren't held out, and store it under ``model_dir``.

    Without such rows nothing is stored. The list of labels and lengths is written last and marks the model
    as complete.
    """
    spark = vectors.sparkSession
    training = _finite(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")).where(~_held_out())
    found = training.agg(F.sort_array(F.collect_set("label")).alias("labels"), F.sort_array(F.collect_set(F.size("embedding"))).alias("lengths")).first()
    if not found["labels"]:
        return
    number = F.array_position(F.array(*map(F.lit, found["labels"])), F.col("label")) - 1
    examples = training.select(_features(found["lengths"]).alias("features"), number.cast("double").alias("label"))
    LogisticRegression(regParam=1e-4, maxIter=100).fit(examples).write().overwrite().save(os.path.join(model_dir, "classifier"))
    spark.createDataFrame([tuple(found)], LAYOUT).coalesce(1).write.mode("overwrite").parquet(os.path.join(model_dir, "layout"))


def predict_labels(vectors: DataFrame, model_dir: str) -> DataFrame:
    """(upload_id, vec_id, label, predicted) for all usable rows of ``vectors``, by the stored model."""
    spark = vectors.sparkSession
    layout = spark.read.schema(LAYOUT).parquet(os.path.join(model_dir, "layout")).first()
    model = LogisticRegressionModel.load(os.path.join(model_dir, "classifier")).setPredictionCol("number")
    usable = _finite(vectors.where("vec_id IS NOT NULL"))
    numbered = model.transform(usable.select("upload_id", "vec_id", "label", _features(layout["lengths"]).alias("features")))
    predicted = F.get(F.array(*map(F.lit, layout["labels"])), F.col("number").cast("int"))
    return numbered.select("upload_id", "vec_id", "label", predicted.alias("predicted"))


def label_vectors(vectors: DataFrame, out_dir: str, retrain: bool = False) -> DataFrame:
    """Predict the label of every unlabelled and every held-out row (vec_id divisible by 5).

    The model is trained once and kept under ``out_dir``; later runs only use it, unless ``retrain`` is set.
    Each run stores the predictions, the held-out accuracy and the confusion matrix beside it.
    """
    spark = vectors.sparkSession
    model_dir = os.path.join(out_dir, "model")
    if retrain or not path_exists(spark, os.path.join(model_dir, "layout")):
        train_label_model(vectors, model_dir)
        if not path_exists(spark, os.path.join(model_dir, "layout")):
            return spark.createDataFrame([], "upload_id long, vec_id long, label int, predicted int")
    path = os.path.join(out_dir, "predictions")
    predict_labels(vectors.where(F.col("label").isNull() | _held_out()), model_dir).write.mode("overwrite").parquet(path)
    predictions = spark.read.parquet(path)
    held_out = predictions.where("label IS NOT NULL")
    confusion = held_out.groupBy("label", "predicted").agg(F.count("*").alias("rows"))
    confusion.write.mode("overwrite").parquet(os.path.join(out_dir, "confusion"))
    accuracy = held_out.agg(F.count("*").alias("rows"), F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"))
    accuracy.write.mode("overwrite").parquet(os.path.join(out_dir, "accuracy"))
    return predictions
