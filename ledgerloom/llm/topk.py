"""Exact top-k inner products by branch and bound on columns.

Queries and candidates meet in blocks.  A block of candidates lies dimension by
dimension, those that carry most of its mass first.  Scores grow one group of
dimensions at a time; what is still missing of a score is at most the product of
the two vectors' remaining lengths, so candidates that cannot reach the query's
k-th best score are dropped and the columns of the others compacted.

Defined results: vectors hold integers.  Vectors meet those of equal length only.
Rows without an id, and null vectors or vectors with null components, take no part.
A query never finds rows with its own id; among equal scores smaller ids come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIMENSIONS_AT_ONCE = 16
CANDIDATES_AT_ONCE = 1024


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows for each query: positions of queries, ids and scores of what they find."""
    order = np.argsort(-(rows.astype(float) ** 2).sum(axis=0), kind="stable")
    # Products are exact in floating point unless they could exceed 53 bits.
    largest = [np.abs(x).max(initial=0).astype(float) for x in (queries, rows)]
    kind = np.float64 if largest[0] * largest[1] * max(len(order), 1) < 2**52 else np.int64
    queries, columns = queries[:, order].astype(kind), np.ascontiguousarray(rows[:, order].T.astype(kind))
    cuts = [*range(0, max(len(order), 1), DIMENSIONS_AT_ONCE), len(order)]
    query_mass, mass = (
        np.stack([np.sqrt((x[c:].astype(float) ** 2).sum(axis=0)) for c in cuts[1:]]) for x in (queries.T, columns)
    )
    best_ids = [np.empty(0, np.int64)] * len(queries)
    best = [np.empty(0, kind)] * len(queries)
    for a in range(0, len(ids), CANDIDATES_AT_ONCE):
        part, part_ids, part_mass = (x[..., a : a + CANDIDATES_AT_ONCE] for x in (columns, ids, mass))
        first = queries[:, : cuts[1]] @ part[: cuts[1]]
        for q, vector in enumerate(queries):
            scores, at = first[q], np.arange(len(part_ids))
            least = best[q][-1] if len(best[q]) == k else None
            for step in range(1, len(cuts)):
                if step > 1:
                    scores = scores + vector[cuts[step - 1] : cuts[step]] @ part[cuts[step - 1] : cuts[step], at]
                if least is not None:
                    reach = query_mass[step - 1, q] * part_mass[step - 1, at]
                    alive = scores + reach * (1 + 1e-9) + 1e-6 >= least
                    scores, at = scores[alive], at[alive]
            other = part_ids[at] != query_ids[q]
            found = np.concatenate([best[q], scores[other]])
            found_ids = np.concatenate([best_ids[q], part_ids[at[other]]])
            top = np.lexsort((found_ids, -found))[:k]
            best[q], best_ids[q] = found[top], found_ids[top]
    return (
        np.repeat(np.arange(len(queries)), [len(x) for x in best]),
        np.concatenate([*best_ids, np.empty(0, np.int64)]),
        np.concatenate([*best, np.empty(0, kind)]).astype(np.int64),
    )


def _search(k: int):
    def search(block: pa.Table) -> pa.Table:
        vectors = block["vector"].combine_chunks()
        ids = block["vec_id"].to_numpy()
        rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        is_query = block["is_query"].to_numpy()
        query_ids = ids[is_query]
        at, found, scores = search_block(rows[is_query], query_ids, rows[~is_query], ids[~is_query], k)
        return pa.table({"query_id": query_ids[at], "vec_id": found, "score": scores})

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of every query among all vectors.

    Both tables have vec_id and vector (array of long).  Returns query_id, rank
    (from 1), vec_id and score.
    """
    complete = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors, queries = (
        x.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where(complete) for x in (vectors, queries)
    )
    queries = queries.distinct()
    blocks = {name: -(-x.count() // block_rows) or 1 for name, x in (("rows", vectors), ("queries", queries))}
    row_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks["rows"]))
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks["queries"]))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    met = (
        vectors.select("*", F.lit(False).alias("is_query"), row_block.alias("a"))
        .withColumn("b", every(blocks["queries"]))
        .unionByName(
            queries.select("*", F.lit(True).alias("is_query"), query_block.alias("b")).withColumn("a", every(blocks["rows"]))
        )
    )
    found = met.groupBy("a", "b", F.size("vector").alias("dimensions")).applyInArrow(
        _search(k), "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
