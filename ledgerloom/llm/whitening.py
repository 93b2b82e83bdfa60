"""Whitening: vectors turned and scaled so that their components are uncorrelated with variance one.

Equal vectors are grouped first.  The covariance is fitted on the different ones,
weighted by their number of copies (or by one each); every different vector is
whitened once and joined back to its copies.

Defined results: vectors hold integers.  Null vectors and vectors with null
components take no part.  Vectors of different lengths are fitted apart.  A
component in which the vectors do not vary, as with a single vector, gets a null
value.  Repeated rows are returned as often as they come; other columns stay unless
they are named like a new one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored
from ledgerloom.llm.texts import bound_batches

#: Columns made, with their types.
NEW = {
    "component": "int",
    "n": "long",
    "deviation": "decimal(38,0)",
    "whitened": "double",
    "explained": "double",
    "identity_error": "double",
}


def _key(vector: str) -> Column:
    """Two hashes with different seeds tell vectors apart and are short to join on."""
    return F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")).alias("key")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(rows: DataFrame, column: str, kind: str, part: Callable[..., np.ndarray]) -> np.ndarray:
    """Sum of ``part(matrix, weights)`` over all rows; every task adds up its own before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch.column(0)), batch.column(1).to_numpy()).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    parts = rows.select(column, "weight").mapInArrow(run, f"at long, value {kind}")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("at")["value"].to_numpy()


def covariance(rows: DataFrame, column: str, n: int, whole: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Weighted covariance around the mean ``whole + rest``, which is taken off before multiplying."""

    def part(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - whole - rest
        return (centred * weights[:, None]).T @ centred

    return _added(rows, column, "double", part).reshape(len(whole), -1) / n


def squared_deviation(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Exact sum over the dimensions of (n * x - sum)^2 for every vector x."""
    whole = sums // n
    near, rest = vectors - whole, sums - n * whole
    largest = max(int(np.abs(near).max(initial=0)), int(rest.max(initial=0)))
    if largest**2 * max(len(sums), 1) >= 2**62:
        near, rest = near.astype(object), rest.astype(object)
    squares, mixed, own = (near * near).sum(axis=1), (near * rest).sum(axis=1), int((rest * rest).sum())
    return [n * n * int(s) - 2 * n * int(m) + own for s, m in zip(squares, mixed, strict=True)]


def _whiten(distinct: DataFrame, most: int) -> DataFrame:
    """Whitened values of different vectors (key, vector, weight), all of one length."""
    n = distinct.agg(F.sum("weight")).first()[0]
    sums = _added(distinct, "vector", "long", lambda vectors, weights: weights @ vectors)
    whole = sums // n
    rest = (sums - n * whole) / n
    fitted = covariance(distinct, "vector", n, whole, rest)
    variances, axes = np.linalg.eigh(fitted)
    variances, axes = variances[::-1][:most], axes[:, ::-1][:, :most]
    total = float(np.trace(fitted))
    varies = variances > total * len(sums) * np.finfo(float).eps
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, variances, 1)), np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            values = (vectors - whole - rest) @ axes * scale
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    batch.column("weight"),
                    pa.array([str(d) for d in squared_deviation(vectors, n, sums)], pa.string()),
                    pa.array(list(values), pa.list_(pa.float64())),
                ],
                names=["key", "weight", "deviation", "values"],
            )

    schema = f"key {distinct.schema['key'].dataType.simpleString()}, weight long, deviation string, values array<double>"
    made = stored(distinct.mapInArrow(run, schema), "whitened")
    error = None
    if varies.any():
        known = made.withColumn("values", F.slice("values", 1, int(varies.sum())))
        mean = _added(known, "values", "double", lambda vectors, weights: weights @ vectors) / n
        spread = covariance(known, "values", n, mean, np.zeros(len(mean)))
        error = float(np.abs(spread - np.eye(len(mean))).max())
    shares = [float(v / total) if total > 0 else 0.0 for v in variances]
    return made.select(
        "key",
        F.lit(n).cast("long").alias("n"),
        F.expr("try_cast(deviation as decimal(38,0))").alias("deviation"),
        F.arrays_zip(
            F.transform("values", lambda v: F.nanvl(v, F.lit(None))).alias("whitened"),
            F.array(*map(F.lit, shares)).alias("explained"),
        ).alias("components"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whiten(rows: DataFrame, vector: str = "vector", most: int = 8, count_copies: bool = True) -> DataFrame:
    """Up to ``most`` whitened components of every row's vector (array of long), in place of the vector.

    Components are numbered from 1 by falling variance.  ``explained`` is a component's
    share of the whole variance, ``deviation`` the exact sum of (n * x - sum)^2, and
    ``identity_error`` how far the covariance of the whitened vectors is from the
    identity.  Without ``count_copies`` equal vectors count once in the fit.
    """
    bound_batches(rows.sparkSession)
    rows = rows.where(F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()) & (F.size(vector) > 0))
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    distinct = rows.groupBy(F.col(vector).alias("vector")).agg(weight.alias("weight"))
    distinct = stored(distinct.select(_key("vector"), "vector", "weight"), "vectors")
    lengths = sorted(r[0] for r in distinct.select(F.size("vector")).distinct().collect())
    kept = [c for c in rows.columns if c != vector and c not in NEW]
    named = rows.select(F.struct(*kept).alias("row"), _key(vector))
    found = [named.join(_whiten(distinct.where(F.size("vector") == length), most), "key") for length in lengths]
    if not found:
        return rows.select(*kept, *[F.lit(None).cast(kind).alias(name) for name, kind in NEW.items()])
    every = reduce(DataFrame.unionByName, found).select("*", F.posexplode("components").alias("at", "component_"))
    values = {
        "component": F.col("at") + 1,
        "whitened": F.col("component_.whitened"),
        "explained": F.col("component_.explained"),
    }
    return every.select("row.*", *[values.get(name, F.col(name)).cast(kind).alias(name) for name, kind in NEW.items()])
