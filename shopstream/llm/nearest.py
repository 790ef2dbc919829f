"""Exact search for the vectors with the greatest inner products, by a table of distances to pivots.

For any pivot p, the distance of a query q and a vector c is at least |d(q, p) - d(c, p)|. The greatest of these bounds
over all pivots limits their inner product, (|q|^2 + |c|^2 - d(q, c)^2) / 2, from above. Vectors are compared with a query
in order of that limit, until the limit falls below the last of the best scores found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import kept_table
from shopstream.llm.vectors import arrays, integer_vectors, matrix
from shopstream.session import job_folder

PIVOTS = 32
#: Vectors that the pivots are chosen from, which also give each query its first scores to beat.
SAMPLE = 4096
#: Queries that are sought in one reading of the table.
BLOCK = 8192
#: Vectors compared at once.
STEP = 512
#: Products and sums below this are exact in doubles.
_EXACT = 2.0**53


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that lie far apart: each is the farthest from those before it."""
    if not len(sample):
        return sample
    values = sample.astype(float)
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        far = np.minimum(far, ((values - values[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(far.argmax()))
    return sample[chosen]


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each vector to each pivot."""
    x, pivots = x.astype(float), pivots.astype(float)
    return np.sqrt(np.maximum((x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T, 0))


def products(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors with a query."""
    if np.abs(x).max(initial=0) * float(np.abs(query).sum()) < _EXACT:
        return (x.astype(float) @ query.astype(float)).astype(np.int64)
    return x @ query


class _Best:
    """The `count` best (score, id) of a query: highest scores first, of equal ones the smaller ids."""

    def __init__(self, count: int):
        self.count, self.scores, self.ids = count, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> float:
        """A score below this changes nothing."""
        return int(self.scores[-1]) if len(self.scores) == self.count else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores):
            scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
            order = np.lexsort((ids, -scores))[:self.count]
            self.scores, self.ids = scores[order], ids[order]


class _Search:
    """Finds the best vectors of each partition for a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, count: int):
        self.ids, self.queries, self.count, self.width = ids, queries, count, queries.shape[1]
        self.squares, self.to_pivots = (queries.astype(float) ** 2).sum(1), distances(queries, pivots)
        self.floor = np.full(len(ids), -np.inf)
        for i, query in enumerate(queries):
            scores = np.sort(products(sample, query)[sample_ids != ids[i]])
            if len(scores) >= count:
                self.floor[i] = scores[-count]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(self.count) for _ in self.ids]
        for batch in batches:
            ids, x = batch.column(0).to_numpy(), matrix(batch.column(1), self.width)
            squares, table = (x.astype(float) ** 2).sum(1), matrix(batch.column(2), self.to_pivots.shape[1])
            for i in range(len(self.ids)):
                self._compare(i, best[i], ids, x, squares, table)
        sizes = [len(b.ids) for b in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, sizes)), pa.array(np.concatenate([b.ids for b in best])),
                                              pa.array(np.concatenate([b.scores for b in best]))], ["query_id", "id", "score"])

    def _compare(self, i: int, best: _Best, ids: np.ndarray, x: np.ndarray, squares: np.ndarray, table: np.ndarray) -> None:
        apart = np.abs(table - self.to_pivots[i].astype(np.float32)).max(1, initial=0).astype(float)
        # The table holds single precision: what its rounding may add is taken off.
        apart = np.maximum(apart - 1e-6 * (np.sqrt(squares) + np.sqrt(self.squares[i]) + 1) * 4, 0)
        limit = (self.squares[i] + squares - apart**2) / 2 + 1e-6 * (self.squares[i] + squares) + 1
        left = np.flatnonzero(limit >= max(self.floor[i], best.least()))
        left = left[np.argsort(-limit[left], kind="stable")]
        for at in range(0, len(left), STEP):
            some = left[at:at + STEP]
            least = max(self.floor[i], best.least())
            if limit[some[0]] < least:
                break
            scores = products(x[some], self.queries[i])
            good = (scores >= least) & (ids[some] != self.ids[i])
            best.add(scores[good], ids[some][good])


def nearest(rows: DataFrame, is_query, count: int = 10, vector: str = "embedding", key: str = "vec_id", scale: int = 1024) -> DataFrame:
    """(query_id, rank, id, score): for each row that the condition `is_query` holds for, the `count` others it is most alike.

    The score is the inner product of the vectors, whose components are first multiplied by `scale` and rounded down. It
    is exact while it fits 64 bits. Equal scores go by the smaller id; a query with fewer others returns them all. Rows
    whose id or vector is null, or whose vector has null, infinite or undefined components, take no part; shorter vectors
    end with zeros. A row never finds rows of its own id; rows that repeat an id are found once each.

    Queries reach the driver one block of BLOCK at a time, and each block costs one reading of the table.
    """
    spark = rows.sparkSession
    kept = rows.where(rows[f"`{key}`"].isNotNull())
    vectors = integer_vectors(kept, vector, scale, kept[f"`{key}`"].cast("bigint").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sample = vectors.select("id", "x").orderBy(F.xxhash64("id"), "id", "x").limit(SAMPLE).toArrow().combine_chunks()
    width = max((len(x) for x in sample["x"]), default=0)
    width = max(width, vectors.agg(F.max(F.size("x"))).first()[0] or 0)
    lists = sample["x"].combine_chunks() if len(sample) else pa.array([], pa.list_(pa.int64()))
    sample_x, sample_ids = matrix(lists, width), sample["id"].to_numpy()
    pivots = choose_pivots(sample_x)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = distances(matrix(batch.column(1), width), pivots).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), arrays(table), batch.column(2)], ["id", "x", "to_pivots", "is_query"])

    table = kept_table(vectors.select("id", "x", "is_query").mapInArrow(measure, "id bigint, x array<bigint>, to_pivots array<float>, is_query boolean"), "pivot-table")

    def search(block: list) -> DataFrame:
        x = matrix(pa.array([r["x"] for r in block], pa.list_(pa.int64())), width)
        found = _Search(np.array([r["id"] for r in block], np.int64), x, pivots, sample_ids, sample_x, count)
        return table.select("id", "x", "to_pivots").mapInArrow(found, "query_id bigint, id bigint, score bigint")

    queries = table.where("is_query").select("id", "x").dropDuplicates(["id"]).toLocalIterator()
    blocks = iter(lambda: list(islice(queries, BLOCK)), [])
    block, following = next(blocks, []), next(blocks, None)
    found = search(block)
    if following is not None:
        folder = job_folder(spark, "nearest", create_if_unset=spark.sparkContext.master.split("[")[0] == "local")
        for block in chain([block, following], blocks):
            search(block).write.mode("append").parquet(folder)
        found = spark.read.parquet(folder)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
