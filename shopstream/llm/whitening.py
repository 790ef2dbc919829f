"""Whitened embeddings: principal components scaled to unit variance, fitted on the distinct vectors.

Equal vectors are grouped first. The covariance is summed from centred blocks of the distinct ones, each weighing one or
as often as it occurs, so that copies neither tilt the components (with weight one) nor cost more work. Each distinct
vector is whitened once, and the results are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import kept_table
from shopstream.llm.vectors import arrays, integer_vectors, join_each, matrix


class Whitening(NamedTuple):
    """Fitted on `n` vectors (the sum of their weights) with these sums; components by falling variance."""

    n: int
    sums: list[int]
    mean: np.ndarray
    #: One component to a column, and the variance along it.
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.directions / np.sqrt(self.variances)


def _covariance(rows: DataFrame, width: int, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of centred(x) over rows (x, weight) whose weights sum to n."""
    size = centred(np.zeros((0, width))).shape[1]
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = centred(matrix(batch.column(0), width))
            total += (values * batch.column(1).to_numpy()[:, None]).T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0])), pa.int32()), pa.array(total[upper])], ["at", "total"])

    sums = rows.select("x", "weight").mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    at = sums["at"].to_numpy()
    out = np.zeros((size, size))
    out[upper[0][at], upper[1][at]] = out[upper[1][at], upper[0][at]] = sums["total"].to_numpy() / n
    return out


def fit_whitening(distinct: DataFrame, components: int) -> Whitening:
    """The whitening of rows (x, weight), with as many components as have any variance, `components` at most.

    The driver gets one number for each two dimensions, however many rows there are.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = int(np.max(batch.column(0).value_lengths().to_numpy(zero_copy_only=False), initial=0))
            weight = batch.column(1).to_numpy()
            total = np.append(weight.sum(), weight @ matrix(batch.column(0), width))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, width), pa.int32()), pa.array(total)], ["at", "total"])

    found = distinct.select("x", "weight").mapInArrow(sums, "at int, total bigint").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    n, *totals = [r["total"] for r in found] or [0]
    if not totals:
        return Whitening(n, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = np.array([s / n for s in totals])
    variances, directions = np.linalg.eigh(_covariance(distinct, len(mean), n, lambda x: x - mean))
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > 1e-12 * max(variances.max(), 1e-300)][:components]
    return Whitening(n, totals, mean, directions[:, order], variances[order], float(variances.sum()))


def whiten(rows: DataFrame, vector: str = "embedding", scale: int = 256, components: int = 4, by_count: bool = False,
           spread: str = "vec_id") -> DataFrame:
    """rows with their whitened vectors, after each component has been multiplied by `scale` and rounded down to x.

    The new columns are `n`, the weight of all distinct x (one each, or as often as they occur with by_count);
    `deviation`, the sum over dimensions of (n * x - sum of x) squared, null beyond 64 bits; `whitened`, a list of up to
    `components` values; `explained`, the share of the variance of each; and `identity_error`, by how much the covariance
    of the whitened vectors differs from the identity at most. Directions without variance give no component, so equal
    vectors alone have an empty list. Rows whose vector is null or has null, infinite or undefined components are left
    out; shorter vectors end with zeros. Repeated rows stay, and columns of rows with these names give way. Rows of a very
    frequent vector are dealt out by the column `spread`.
    """
    new = ("n", "deviation", "whitened", "explained", "identity_error")
    columns = [c for c in rows.columns if c.lower() not in new]
    named = integer_vectors(rows, vector, scale, F.struct(*(rows[f"`{c}`"] for c in columns)).alias("row"), rows[f"`{spread}`"].alias("spread_by"))
    weight = F.col("times") if by_count else F.lit(1).cast("long")
    distinct = kept_table(named.groupBy("x").agg(F.count("*").alias("times")).withColumn("weight", weight), "distinct-vectors")
    model = fit_whitening(distinct, components)
    width = len(model.mean)
    identity = _covariance(distinct, width, max(model.n, 1), model.apply) - np.eye(len(model.variances))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(model.sums, np.int64)
        for batch in batches:
            x = matrix(batch.column(0), width)
            large = ((model.n * (x - model.mean)) ** 2).sum(1) > 2.0**63 * (1 - 1e-9)
            deviation = ((model.n * x - sums) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(deviation, mask=large), arrays(model.apply(x))],
                                             ["x", "times", "deviation", "whitened"])

    whitened = distinct.select("x", "times").mapInArrow(each, "x array<bigint>, times bigint, deviation bigint, whitened array<double>")
    found = join_each(named, whitened, "x", F.col("spread_by"))
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    return found.select(*(F.col(f"row.`{c}`").alias(c) for c in columns), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        shares.alias("explained"), F.lit(float(np.abs(identity).max(initial=0))).alias("identity_error"))
