"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its character n-grams, hashed into a fixed number of
features. Each feature is scaled by its naive Bayes log-count ratio, the log of
how much likelier it is in toxic texts, and a logistic regression is fitted on
the scaled features. Features that say next to nothing are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.support import stored, text_or_empty

NGRAM_SIZES = (4, 5, 6)
FEATURE_BITS = 20
#: Distinct labelled texts to learn from; of more, a sample of this expected size is drawn by a hash.
TRAINING_TEXTS = 40_000
#: A feature needs this many texts and this absolute log ratio, and only so many are kept.
MIN_TEXTS = 4
MIN_LOG_RATIO = 1.0
MAX_FEATURES = 50_000


def ngram_features(text: str) -> np.ndarray:
    """Hashed character n-grams of a whole text, repeats included, lower-cased, words apart by one space."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), "<u4").astype("uint64")
    rolled, found = codes, [np.zeros(0, "int64")]
    for size in range(2, min(NGRAM_SIZES[-1], len(codes)) + 1):
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :]
        if size in NGRAM_SIZES:
            mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            found.append((mixed >> np.uint64(64 - FEATURE_BITS)).view("int64"))
    return np.concatenate(found)


@dataclass(frozen=True)
class ToxicityModel:
    """The features kept, their log-count ratios, the weights of the scaled features, and the intercept."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _place(self) -> np.ndarray:
        place = np.full(1 << FEATURE_BITS, -1, "int32")
        place[self.features] = np.arange(len(self.features))
        return place

    def known(self, text: str) -> np.ndarray:
        """Places of the distinct kept features that a text has, ascending."""
        places = self._place[ngram_features(text)]
        return np.unique(places[places >= 0])

    def score(self, text: str) -> float:
        at = self.known(text)
        total = (self.weights[at] * self.ratios[at]).sum() + self.intercept
        return float(1.0 / (1.0 + np.exp(-np.clip(total, -500, 500))))


def text_key() -> Column:
    return F.xxhash64(text_or_empty())


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, 1 << FEATURE_BITS), "int64")
    for rows in batches:
        for text, label, copies in zip(rows["text"], rows["label"], rows["copies"], strict=True):
            counts[label][ngram_features(text)] += copies  # once for each text: numpy adds a repeated index once
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pd.DataFrame({"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]})


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows with a ``text`` and a ``label`` of 0 or 1; rows with a null label are left out.

    Copies of a text are one row that weighs as much as all of them. The sample
    and the fit depend on the rows alone. If all rows have one label, every text
    gets it; without rows, every text is clean. A column ``text_key`` with the
    text's hash, if there is one, lets the texts be counted without being moved.
    """
    if "text_key" not in labelled.columns:
        labelled = labelled.withColumn("text_key", text_key())
    rows = labelled.where("label in (0, 1)").select(text_or_empty().alias("text"), "text_key", F.col("label").cast("int").alias("label"))
    texts = rows.select("text_key").distinct().count()
    share = min(1.0, TRAINING_TEXTS / max(1, texts))
    drawn = F.pmod("text_key", F.lit(1_000_000)) < F.lit(share * 1_000_000)
    copies = rows.where(drawn).groupBy("text", "label").agg(F.count(F.lit(1)).alias("copies"))
    rows = stored(copies.repartition(F.xxhash64("text")), "toxicity-training")
    totals = {r["label"]: r["copies"] for r in rows.groupBy("label").agg(F.sum("copies").alias("copies")).collect()}
    if set(totals) != {0, 1}:
        return ToxicityModel(np.zeros(0, "int64"), np.zeros(0), np.zeros(0), 500.0 if 1 in totals else -500.0)

    toxic = (F.col("toxic") + 1) / F.lit(totals[1] + 2)
    clean = (F.col("clean") + 1) / F.lit(totals[0] + 2)
    chosen = (
        rows.mapInPandas(_count_features, "feature long, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= MIN_TEXTS)
        .select("feature", "toxic", F.log(toxic / clean).alias("ratio"))
        .where(F.abs("ratio") >= MIN_LOG_RATIO)
        .orderBy(F.desc(F.abs("ratio") * F.log1p("toxic")), "feature")
        .limit(MAX_FEATURES)
        .toPandas()
        .sort_values("feature")
    )
    features, ratios = chosen["feature"].to_numpy("int64"), chosen["ratio"].to_numpy("float64")
    unfitted = ToxicityModel(features, ratios, np.zeros(len(features)), 0.0)

    @F.udf(VectorUDT())
    def scaled(text: str):
        at = unfitted.known(text)
        return Vectors.sparse(len(features), at, ratios[at])

    vectors = stored(rows.select("label", "copies", scaled("text").alias("features")), "toxicity-features")
    fitted = LogisticRegression(labelCol="label", weightCol="copies", regParam=1e-3, standardization=False, maxIter=60).fit(vectors)
    return ToxicityModel(features, ratios, fitted.coefficients.toArray(), fitted.intercept)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of every whole text, from 0 to 1; null and empty texts get the score of no features."""

    def score(texts):
        return texts.map(model.score).astype("float64")

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: its id's CRC-32 is divisible by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def fit_on_documents(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents that aren't held out."""
    known = labels.where(~is_held_out(F.col("doc_id"))).select(F.col("doc_id").alias("of_doc"), F.col("toxic").alias("label"))
    return fit_toxicity(documents.select("doc_id", "text", text_key().alias("text_key")).join(known, F.col("doc_id") == F.col("of_doc")))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents: doc_id, held_out, score, predicted (1 from a score of 0.5).

    One row per input row; other columns are ignored. An empty table gives an
    empty result.
    """
    model = fit_on_documents(documents, labels)
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents scored below 0.5, with their columns unchanged."""
    return documents.where(toxicity_score(model, F.col("text")) < 0.5)
