"""Toxicity by category: a chain of linear models over word beginnings.

Each category's model also sees the chances that the earlier models give, as they come out for rows the earlier
models were not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import Texts, as_texts, chunks, map_texts, mixed, owners, span_hashes, words

#: Bytes of a word's beginning that make a feature; stems show under any ending.
BEGINNINGS = (4, 5, 6, 8)
BUCKETS = 2**20
#: Features that the models use.
VOCABULARY = 400
FOLDS = 3
RIDGE = 0.05


class Chain(NamedTuple):
    categories: tuple[str, ...]
    #: Bucket -> feature, -1 for none.
    features: np.ndarray
    #: Per category: an intercept, a weight for each feature, and one for each earlier category.
    weights: list[np.ndarray]


def buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of every word and its beginnings (columns), and the text of each word."""
    found = words(texts)
    size = found.ends - found.starts
    out = np.empty((len(size), len(BEGINNINGS) + 1), np.int32)
    for i, most in enumerate((*BEGINNINGS, None)):
        ends = found.ends if most is None else found.starts + np.minimum(size, most)
        hashes = span_hashes(texts, found.starts, ends)
        out[:, i] = mixed(hashes + np.uint64(i)) >> np.uint64(44)
    return out, owners(found.first)


def hits(texts: Texts, features: np.ndarray) -> np.ndarray:
    """0/1 for each text (row) and feature (column)."""
    found, of = buckets(texts)
    out = np.zeros((len(texts.offsets) - 1, VOCABULARY), np.float32)
    which = features[found]
    row, column = np.nonzero(which >= 0)
    out[of[row], which[row, column]] = 1
    return out


def informative(labelled: DataFrame, label: str, text: str) -> np.ndarray:
    """Bucket -> feature for the VOCABULARY buckets whose presence tells most about the label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for at, part in chunks(batch.column(0)):
                found, of = buckets(as_texts(part))
                y = batch.column(1).slice(at, len(part)).to_numpy(zero_copy_only=False)
                once = np.unique((of[:, None].astype(np.int64) * BUCKETS + found).reshape(-1))
                for value in (0, 1):
                    total[value, :-1] += np.bincount(once[y[once // BUCKETS] == value] % BUCKETS, minlength=BUCKETS)
                    total[value, -1] += np.count_nonzero(y == value)
        cells = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[0, cells]), pa.array(total[1, cells])],
                                         ["bucket", "without", "with"])

    counts = (labelled.select(labelled[f"`{text}`"].cast("string"), labelled[f"`{label}`"].cast("int"))
              .mapInArrow(count, "bucket int, without long, with long")
              .groupBy("bucket").agg(F.sum("without").alias("without"), F.sum("with").alias("with")))
    rows = counts.where(F.col("bucket") == BUCKETS).collect()
    features = np.full(BUCKETS, -1, np.int16)
    if rows and rows[0]["with"] and rows[0]["without"]:
        rate = rows[0]["with"] / rows[0]["without"]
        gain = F.col("with") * F.log((F.col("with") + 0.5 * rate) / (F.col("without") + 0.5) / rate)
        best = (counts.where((F.col("bucket") < BUCKETS) & (F.col("with") >= 2)).withColumn("gain", gain).where("gain > 0")
                .orderBy(F.desc("gain"), "bucket").limit(VOCABULARY).collect())
        features[[r["bucket"] for r in best]] = np.arange(len(best))
    return features


def logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression on rows that count `times` each, by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], RIDGE)
    penalty[0] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (times * (y - p)) - penalty * w
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-6), slope)
        w += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-3:
            break
    return w


def chances(x: np.ndarray, weights: Sequence[np.ndarray]) -> np.ndarray:
    """The chance of each category (column), each after the earlier ones."""
    out = np.zeros((len(x), len(weights)))
    for i, w in enumerate(weights):
        total = w[0] + x @ w[1:1 + x.shape[1]] + out[:, :i] @ w[1 + x.shape[1]:]
        out[:, i] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return out


def kinds_of(x: np.ndarray, y: np.ndarray, times: np.ndarray, kinds: int) -> np.ndarray:
    """0/1 for each row and kind (column): the rows with y = 1, grouped by the features that they have in common.

    A group starts from the most frequent feature among the rows that no earlier group's feature covers. Each row then
    joins the group whose mean it is closest to. Rows without any feature are of no kind.
    """
    mine = np.flatnonzero((y == 1) & x.any(1))
    rows, left = x[mine], times[mine].copy()
    centres = np.zeros((kinds, x.shape[1]))
    for centre in centres:
        common = np.argmax(left @ rows)
        centre[common] = left.any()
        left[rows[:, common] > 0] = 0
    rows = rows / np.sqrt(rows.sum(1, keepdims=True))
    for _ in range(10):
        near = np.eye(kinds)[np.argmax(rows @ centres.T, 1)]
        centres = (near * times[mine, None]).T @ rows
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    out = np.zeros((len(x), kinds), int)
    out[mine] = near
    return out


def train_chain(labelled: DataFrame, categories: Sequence[str], text: str = "text", kinds: int = 0) -> Chain:
    """A chain over the 0/1 columns `categories` of labelled texts, in this order; the last one picks the features.

    With `kinds`, the texts of the last category are grouped by their telling words into so many kinds, and the chain
    starts with them as categories kind_1, kind_2 and so on: a way to get categories where labels name only one.
    The rows are gathered on the driver as a few hundred bits each: pass a bounded sample. Rows with a null
    category are left out. Without rows of both kinds every chance is the share of rows that have the category.
    """
    labelled = labelled.dropna(subset=list(categories))
    features = informative(labelled, categories[-1], text)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in chunks(batch.column(0)):
                rows = np.packbits(hits(as_texts(part), features) > 0, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(1).slice(at, len(part))],
                                                 ["bits", "labels"])

    same = (labelled.select(labelled[f"`{text}`"].cast("string"), F.array(*(F.col(f"`{c}`").cast("int") for c in categories)))
            .mapInArrow(found, "bits binary, labels array<int>").groupBy("bits", "labels").count().orderBy("bits", "labels").toPandas())
    n = len(same)
    categories = [*(f"kind_{i + 1}" for i in range(kinds)), *categories]
    if not n:
        return Chain(tuple(categories), features, [np.zeros(1 + VOCABULARY + i) for i in range(len(categories))])
    x = np.unpackbits(np.frombuffer(b"".join(map(bytes, same["bits"])), np.uint8).reshape(n, -1), axis=1)[:, :VOCABULARY].astype(float)
    y, times = np.vstack(same["labels"]), same["count"].to_numpy(float)
    y = np.column_stack([kinds_of(x, y[:, -1], times, kinds), y]) if kinds else y
    x = np.column_stack([np.ones(n), x])
    fold = np.random.default_rng(4).integers(0, FOLDS, n)
    weights = []
    for i in range(len(categories)):
        weights.append(logistic(x, y[:, i], times))
        unseen = np.zeros(n)
        for f in range(FOLDS if i + 1 < len(categories) else 0):
            w = logistic(x[fold != f], y[fold != f, i], times[fold != f])
            unseen[fold == f] = 1 / (1 + np.exp(-np.clip(x[fold == f] @ w, -30, 30)))
        x = np.column_stack([x, unseen])
    return Chain(tuple(categories), features, weights)


def rate_toxicity(docs: DataFrame, chain: Chain, text: str = "text", threshold: float = 0.5,
                  keep: Sequence[str] | None = None) -> DataFrame:
    """docs (or its columns `keep`) with a chance for each category, `p_<category>`, and the boolean `toxic`.

    toxic tells whether the last category's chance reaches the threshold. Null and empty texts are rated as
    texts without any telling word. Columns of the new names give way.
    """
    def rate(part: pa.Array) -> list[pa.Array]:
        p = chances(hits(as_texts(part), chain.features), chain.weights)
        return [*(pa.array(c) for c in p.T), pa.array(p[:, -1] >= threshold)]

    fields = "".join(f"`p_{c}` double, " for c in chain.categories) + "toxic boolean"
    return map_texts(docs, rate, fields, text, keep)
