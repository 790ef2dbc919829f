"""Embeddings as vectors of integers, whose sums and products are exact, and joins that no frequent one holds up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is frequent if more than one in so many rows has it, so there are fewer frequent keys than this.
RARE = 1000
#: Tasks that the rows of a frequent key are dealt over.
SHARES = 64


def integer_vectors(rows: DataFrame, vector: str, scale: int, *columns: Column) -> DataFrame:
    """`columns` with `x`, the components of a vector times `scale`, rounded down.

    Rows whose vector is null or holds null, infinite or undefined components are left out.
    """
    values = rows[f"`{vector}`"].cast("array<double>")
    finite = F.forall(values, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return rows.where(values.isNotNull() & finite).select(*columns, F.transform(values, lambda c: F.floor(c * scale)).alias("x"))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end with zeros."""
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def arrays(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(np.ascontiguousarray(values).reshape(-1)))


def join_each(rows: DataFrame, each: DataFrame, key: str, spread: Column) -> DataFrame:
    """rows with the columns of `each`, which has one row per key and the number `times` of rows that have the key.

    Rows of a frequent key are dealt over SHARES tasks by the hash of `spread`. Only frequent keys are broadcast, of
    which there are fewer than RARE.
    """
    total = each.agg(F.sum("times")).first()[0] or 0
    often = F.col("times") * RARE > total
    frequent = F.broadcast(each.where(often).select(key, F.lit(SHARES).alias("shares")))
    dealt = rows.withColumn("spread", F.xxhash64(spread)).join(frequent, key, "left")
    dealt = dealt.withColumn("share", F.coalesce(F.pmod("spread", "shares"), F.lit(0).cast("long"))).drop("spread", "shares")
    copies = each.withColumn("share", F.explode(F.when(often, F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))))
    return dealt.join(copies, [key, "share"]).drop("share", "times")
