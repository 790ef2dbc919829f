"""A quality score per document: random Fourier features of text statistics, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.repetition import repeats, repetition_counts
from shopstream.llm.storage import stored
from shopstream.llm.texts import as_texts, lists, map_texts, owners, span_hashes, words

#: Cosine features that approximate a Gaussian kernel, and the kernel's width in standard deviations.
FEATURES, WIDTH = 160, 3.0
RIDGE = 1e-3
#: Steps that raw scores are counted in before calibration.
STEPS = 1000


def text_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` of docs and `statistics`: length, repetition and the mix of characters of each whole text."""
    def measure(part: pa.Array) -> list[pa.Array]:
        texts = as_texts(part)
        c, found, n = repetition_counts(texts), words(texts), len(part)
        of_byte = lambda mask: np.diff(np.append(0, np.cumsum(mask))[texts.offsets])
        data = texts.data
        again = repeats(span_hashes(texts, found.starts, found.ends) + owners(found.first).astype(np.uint64) * np.uint64(2**63 - 25))[1]
        seen = np.bincount(owners(found.first), again, n)
        many, letters, size = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1), np.maximum(np.diff(texts.offsets), 1)
        upper = of_byte(data - np.uint8(0x41) < 26)
        columns = [np.log1p(c["n_words"]), letters / many, seen / many, c["n_repeat_words"] / many, c["repeated_5"] / letters,
                   c["repeated_lines"] / np.maximum(c["chars"], 1), np.sqrt(c["n_symbols"] / letters), np.sqrt(upper / size),
                   np.sqrt(of_byte(data - np.uint8(0x30) < 10) / size), np.sqrt(of_byte(np.isin(data, np.frombuffer(b"!?", np.uint8))) / many),
                   np.sqrt(of_byte(np.isin(data, np.frombuffer(b".,;:", np.uint8))) / many), np.sqrt(of_byte(data == 0x0A) / many)]
        return [lists(np.column_stack(columns).reshape(-1), np.arange(n + 1) * len(columns))]

    return map_texts(docs, measure, "statistics array<double>", text, keep)


class KernelRidge:
    """Scores of text statistics; trained by `fit`."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        self.mean, self.spread = mean, np.maximum(spread, 1e-6)
        self.turns = np.random.default_rng(6).normal(0, 1 / WIDTH, (len(mean), FEATURES))
        self.shifts = np.random.default_rng(7).uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps, self.chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def features(self, statistics: pd.Series) -> np.ndarray:
        x = np.clip((np.vstack(statistics) - self.mean) / self.spread, -6, 6)
        return np.column_stack([np.cos(x @ self.turns + self.shifts), np.ones(len(x))])

    def raw(self, statistics: pd.Series, weights: np.ndarray | None = None) -> np.ndarray:
        return self.features(statistics) @ (self.weights if weights is None else weights)

    def scores(self, statistics: pd.Series) -> np.ndarray:
        """Calibrated chances; a thousandth of the raw score keeps the order where the calibration is flat."""
        raw = np.clip(self.raw(statistics), 0, 1)
        return np.clip(0.999 * np.interp(raw, self.steps, self.chances) + 0.001 * raw, 0, 1)


def fit(labelled: DataFrame) -> KernelRidge:
    """A model of label (0 or 1) by `statistics`; column `fold` (0 or 1) deals the rows into two halves.

    Every partition sums its part of the normal equations. The calibration uses scores of rows by the weights
    fitted to the other half. Without labelled rows every score is one half.
    """
    mean = labelled.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").toPandas()
    if mean.empty:
        model = KernelRidge(np.zeros(1), np.ones(1))
        model.chances = np.array([0.5, 0.5])
        model.mean = model.spread = None
        return model
    model = KernelRidge(mean.iloc[:, 1].to_numpy(), mean.iloc[:, 2].to_numpy())

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, FEATURES + 1, FEATURES + 2))
        for rows in frames:
            x, y, fold = model.features(rows["statistics"]), rows["label"].to_numpy(float), rows["fold"].to_numpy()
            for half in (0, 1):
                mine = x[fold == half]
                total[half] += mine.T @ np.column_stack([mine, y[fold == half]])
        if total.any():
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.reshape(-1)})

    cells = labelled.mapInPandas(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = cells.sort_values("cell")["value"].to_numpy().reshape(2, FEATURES + 1, FEATURES + 2)

    def solved(t: np.ndarray) -> np.ndarray:
        return np.linalg.solve(t[:, :-1] + RIDGE * max(t[-1, -2], 1) * np.eye(FEATURES + 1), t[:, -1])

    model.weights = solved(total.sum(0))
    other = [solved(total[1]), solved(total[0])]

    @F.pandas_udf("double")
    def held_out(statistics: pd.Series, fold: pd.Series) -> pd.Series:
        both = np.column_stack([model.raw(statistics, w) for w in other])
        return pd.Series(np.round(np.clip(both[np.arange(len(fold)), fold], 0, 1) * STEPS) / STEPS)

    counted = (labelled.groupBy(held_out("statistics", "fold").alias("step"))
               .agg(F.avg(F.col("label").cast("double")).alias("label"), F.count("*").cast("double").alias("weight"))
               .withColumn("features", array_to_vector(F.array("step"))).coalesce(1))
    curve = IsotonicRegression(weightCol="weight").fit(counted)
    model.steps, model.chances = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality", text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of docs.

    `labels` has the same key; `held_out` is a condition on doc_id for rows that nothing is learnt from (null:
    false). Null and empty texts are scored as texts of no words. predicted is 1 from a score of one half.
    """
    known = labels.select(labels[f"`{key}`"].alias("doc_id"), labels[f"`{label}`"].alias("label")).dropna()
    rows = stored(text_statistics(docs.select(docs[f"`{key}`"].alias("doc_id"), docs[f"`{text}`"].alias("text")), keep=["doc_id"])
                  .withColumn("held_out", F.coalesce(held_out, F.lit(False))))
    model = fit(rows.where("not held_out").join(known, "doc_id")
                .select("statistics", "label", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("fold")))

    @F.pandas_udf("double")
    def scored(statistics: pd.Series) -> pd.Series:
        return pd.Series(np.full(len(statistics), 0.5) if model.mean is None else model.scores(statistics))

    return (rows.select("doc_id", "held_out", scored("statistics").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
