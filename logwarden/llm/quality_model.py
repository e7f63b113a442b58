"""A learned quality score: random Fourier features, ridge regression and isotonic calibration.

A text is reduced to a few statistics. Random cosines of them approximate a Gaussian kernel, so a
linear ridge fit on the cosines is a kernel fit whose normal equations are plain sums over rows:
each partition adds up its own, and only the sum is solved on the driver. A part of the labelled
rows that the fit hasn't seen turns raw values into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.arrow_text import text_statistics
from logwarden.llm.partition_sums import summed_rows
from logwarden.llm.tables import corpus_table, likely_rows
from logwarden.session import ensure_checkpoint_dir

COSINES = 256
#: Standard deviations over which the Gaussian kernel falls off.
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
#: Raw values are rounded to this step before calibration, which bounds its input.
CALIBRATION_STEP = 0.002
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """Everything a task needs to score statistics; a few hundred kilobytes at most."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def cosines(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(11)
        directions = rng.normal(size=(statistics.shape[1], COSINES)) / KERNEL_WIDTH
        shifts = rng.uniform(0, 2 * np.pi, COSINES)
        scaled = np.clip((statistics - self.centre) / self.scale, -8, 8)
        return np.column_stack([np.cos(scaled @ directions + shifts) * np.sqrt(2 / COSINES), np.ones(len(scaled))])

    def value(self, statistics: np.ndarray) -> np.ndarray:
        return self.cosines(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probabilities; within a step of the calibration, the raw value still decides the order."""
        value = self.value(statistics)
        level = np.interp(value, self.raw, self.probability)
        return np.clip(0.999 * level + 0.001 * np.clip(value, 0, 1), 0, 1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float)


def _statistics(batches):
    for batch in batches:
        values = text_statistics(batch.column("text"))
        yield pa.record_batch([batch.column("doc_id"), pa.array(list(values), pa.list_(pa.float64()))],
                              names=["doc_id", "statistics"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and an array of statistics per row of ``docs(doc_id, text, ...)``; null counts as empty."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_statistics, "doc_id long, statistics array<double>")


def _sums(frames, model):
    """The partition's share of the normal equations, one row of the matrix per output row."""
    total = np.zeros((COSINES + 1, COSINES + 2))
    for frame in frames:
        cosines = model.cosines(_matrix(frame["statistics"]))
        total += cosines.T @ np.column_stack([cosines, frame["label"].to_numpy(float)])
    yield pd.DataFrame({"slot": range(len(total)), "part": list(total)})


def fit_quality_model(labelled: DataFrame) -> QualityModel | None:
    """Fit on ``labelled(statistics, label, calibrate)``: label 0 or 1; rows with ``calibrate`` only calibrate.

    All rows count. Returns None if there is no row to fit.
    """
    moments = (labelled.where("not calibrate").select(F.posexplode("statistics")).groupBy("pos")
               .agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect())
    if not moments:
        return None
    model = QualityModel(np.array([m[1] for m in moments]), np.array([m[2] or 1.0 for m in moments]),
                         np.zeros(COSINES + 1), np.zeros(1), np.zeros(1))
    parts = labelled.where("not calibrate").mapInPandas(lambda frames: _sums(frames, model),
                                                        "slot int, part array<double>")
    sums = summed_rows(parts, COSINES + 1, COSINES + 2)
    rows = sums[-1, -2]
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * rows * np.eye(COSINES + 1) / COSINES, sums[:, -1])

    value = F.pandas_udf(lambda s: pd.Series(model.value(_matrix(s))), "double")
    steps = (labelled.select((F.round(value("statistics") / CALIBRATION_STEP) * CALIBRATION_STEP).alias("raw"),
                             "label", "calibrate")
             .where("calibrate").groupBy("raw").agg(F.avg("label").alias("rate"), F.count("*").cast("double").alias("rows")))
    steps = steps.cache()
    try:
        if steps.isEmpty():
            model.raw, model.probability = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        else:
            fitted = IsotonicRegression(featuresCol="raw", labelCol="rate", weightCol="rows").fit(steps)
            model.raw, model.probability = fitted.boundaries.toArray(), fitted.predictions.toArray()
    finally:
        steps.unpersist()
    return model


def _fold(doc_id: Column) -> Column:
    """0 for the fifth of ids whose labels are never read, 1 for the fifth that calibrates."""
    return F.crc32(doc_id.cast("string")) % 5


def _usable_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` of the labels that are neither null nor held out."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
    return known.where((_fold(F.col("doc_id")) != 0) & F.col("label").isNotNull())


def learn_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on ``labels(doc_id, quality)`` of the documents in ``statistics(doc_id, statistics)``.

    Labels that are null, held out or belong to no document don't count; None without any other.
    """
    return fit_quality_model(
        statistics.join(_usable_labels(labels), "doc_id")
        .select("statistics", "label", (_fold(F.col("doc_id")) == 1).alias("calibrate")).checkpoint())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text, ...)`` with a model learned from ``labels(doc_id, quality)``.

    Returns ``doc_id``, ``held_out`` (its label was not learned from), ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.3). Null and empty texts are scored like any other. Without any
    usable label all scores are 0.5. Repeated rows are returned as often as they come; rows without a
    doc_id are scored and not held out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    statistics = document_statistics(docs).checkpoint()
    model = learn_quality(statistics, labels)
    score = (F.pandas_udf(lambda s: pd.Series(model.score(_matrix(s))), "double")("statistics")
             if model else F.lit(0.5))
    held_out = F.coalesce(_fold(F.col("doc_id")) == 0, F.lit(False))
    return (statistics.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that score 0.3 or more, with all their columns. Without usable labels, all rows.

    The model learns from the labelled rows of ``examples(doc_id, text, ...)``, by default ``docs``. If
    ``docs`` has been filtered before, pass the unfiltered table: what is left shows too few poor texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Texts are reduced to statistics where they are read; only these meet the labels in a shuffle.
    examples = likely_rows(docs if examples is None else examples, _usable_labels(labels))
    model = learn_quality(document_statistics(examples), labels)
    if model is None:
        return docs

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_statistics(pa.array(texts, pa.large_string()))))
    return docs.where(F.pandas_udf(score, "double")(F.col("text").cast("string")) >= THRESHOLD)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's learned quality score."""
    return score_quality(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
