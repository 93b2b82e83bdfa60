"""Mix sources to target weights, in blocks of equally many words.

Each source's documents are laid end to end and cut into blocks of fixed length.
A source's share of the mix becomes a number of slots, dealt to output shards by
a multinomial draw.  Slot k of a source holds block p(k), where p is a
pseudorandom permutation of the source's blocks: a source is gone through once
before any block repeats, no sort or state is needed, and reruns agree.

Defined results: null sources are one source, sorted last.  Documents without
words take no part.  Rows that repeat a doc_id are mixed as rows of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.texts import WORD_PATTERN, map_runs
from ledgerloom.session import checkpoint_dir

LAID_OUT = "doc_id, source, row_hash, size, first_word"


def targets(sizes: list[int], weights: list[float], share: float, most_repeats: float) -> list[float]:
    """Words wanted of each source: ``share`` of all words, split by weight.

    No target exceeds ``most_repeats`` times its source; what lies above is
    shared among the other sources by weight, until none is above.
    """
    wanted = [0.0] * len(sizes)
    open_sources = {i for i, n in enumerate(sizes) if n}
    left = share * sum(sizes)
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if left * weights[i] / total >= most_repeats * sizes[i]}
        for i in full or open_sources:
            wanted[i] = float(min(left * weights[i] / total, most_repeats * sizes[i]))
        if not full:
            break
        left -= sum(wanted[i] for i in full)
        open_sources -= full
    return wanted


def lay_out(docs: DataFrame, block_words: int, bucket_docs: int = 500) -> tuple[DataFrame, DataFrame]:
    """Give every document its place among its source's blocks.

    A source is laid out in buckets of about ``bucket_docs`` documents, each with
    blocks of its own, so a source that holds most rows is spread like any other.
    Returns the documents and one row per source (source, size, blocks).
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        "doc_id",
        "source",
        F.xxhash64("doc_id", "text").alias("row_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    per_source = rows.groupBy("source").agg(F.ceil(F.count("*") / bucket_docs).alias("buckets"))
    same_source = F.col("s.source").eqNullSafe(F.col("r.source"))
    bucketed = (
        rows.alias("r")
        .join(per_source.alias("s"), same_source)
        .select("r.*", F.pmod("r.row_hash", "s.buckets").alias("bucket"))
    )
    in_bucket = Window.partitionBy("source", "bucket").orderBy("doc_id", "row_hash")
    placed = bucketed.withColumn(
        "first_word", F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    buckets = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    buckets = buckets.withColumn("blocks", F.ceil(F.col("size") / block_words))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    bases = buckets.select(
        "source", "bucket", (F.sum("blocks").over(before) - F.col("blocks")).alias("base")
    )
    # First words count over the whole source; a bucket starts at a block of its own.
    laid = placed.alias("r").join(
        bases.alias("s"), same_source & (F.col("r.bucket") == F.col("s.bucket"))
    ).select(
        "doc_id", "r.source", "row_hash", "size", (F.col("first_word") + F.col("base") * block_words).alias("first_word")
    )
    sources = buckets.groupBy("source").agg(F.sum("size").alias("size"), F.sum("blocks").alias("blocks"))
    return laid.checkpoint(), sources


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0 .. count - 1, for many indices at once.

    A four-round Feistel network permutes the next even power of two; results
    outside the range go through it again until they are inside.
    """
    half = np.ceil(np.log2(np.maximum(count, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo].astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        value[todo] = (left << half[todo]) | right
        todo = todo[value[todo] >= count[todo].astype(np.uint64)]
    return value.astype(np.int64)


def _deal(seed: int):
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                drawn = np.random.default_rng([seed, s.number]).multinomial(s.slots, np.full(s.shards, 1 / s.shards))
                yield pd.DataFrame(
                    {
                        "number": s.number,
                        "blocks": s.blocks,
                        "shard": np.arange(s.shards),
                        "first": np.cumsum(drawn) - drawn,
                        "after": np.cumsum(drawn),
                    }
                )

    return deal


def _block_of(slot: pd.Series, blocks: pd.Series, number: pd.Series) -> pd.Series:
    slot, blocks = slot.to_numpy(), blocks.to_numpy()
    return pd.Series(permuted(slot % blocks, blocks, number.to_numpy() * 1000 + slot // blocks))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 64,
    shard_blocks: int = 16_384,
    seed: int = 11,
    slots_per_task: int = 200_000,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Choose the words of a mix.

    ``docs`` needs doc_id, source and text.  Sources take ``weights`` in turn, in
    code point order.  Returns three tables: every document (doc_id, source,
    row_hash, size, first_word); what the mix takes of them, one row per document
    and block (the same columns with shard, round, start and words: ``words``
    words from word ``start`` on); and every source (source, source_size, target).

    One row per source passes through the driver.
    """
    laid, sources = lay_out(docs, block_words)
    spark: SparkSession = docs.sparkSession
    found = sorted(sources.collect(), key=lambda s: (s["source"] is None, s["source"] or ""))
    wanted = targets(
        [s["size"] for s in found], [weights[i % len(weights)] for i in range(len(found))], share, most_repeats
    )
    slots = [round(t / s["size"] * s["blocks"]) if s["size"] else 0 for t, s in zip(wanted, found, strict=True)]
    shards = -(-sum(slots) // shard_blocks) or 1
    plan = spark.createDataFrame(
        [
            (i, s["source"], s["size"], t, s["blocks"], n, shards)
            for i, (s, t, n) in enumerate(zip(found, wanted, slots, strict=True))
        ],
        "number int, source string, source_size long, target double, blocks long, slots long, shards int",
    )
    dealt = (
        plan.where("slots > 0")
        .select("number", "blocks", "slots", "shards")
        .mapInPandas(_deal(seed), "number int, blocks long, shard int, first long, after long")
        .where("after > first")
        .repartition(sum(slots) // slots_per_task + 1, "number", "shard")
        .select("number", "blocks", "shard", F.explode(F.expr("sequence(first, after - 1)")).alias("slot"))
        .select(
            "number",
            "shard",
            F.expr("cast(slot div blocks as int)").alias("round"),
            F.pandas_udf(_block_of, "long")("slot", "blocks", "number").alias("block"),
        )
    )
    numbered = laid.alias("r").join(
        F.broadcast(plan.select("number", "source").alias("s")), F.col("r.source").eqNullSafe(F.col("s.source"))
    )
    last = F.col("first_word") + F.col("size")
    pieces = numbered.where("size > 0").select(
        "r.*",
        "number",
        F.explode(F.sequence(F.floor(F.col("first_word") / block_words), F.floor((last - 1) / block_words))).alias(
            "block"
        ),
    )
    start = F.greatest(F.col("block") * block_words, "first_word")
    # The planner takes the slots for a small table, since they grow out of one row per source.
    taken = pieces.join(dealt.hint("merge"), ["number", "block"]).select(
        *LAID_OUT.split(", "),
        "shard",
        "round",
        (start - F.col("first_word")).alias("start"),
        (F.least((F.col("block") + 1) * block_words, last) - start).alias("words"),
    )
    return laid, taken, plan.select("source", "source_size", "target")


def taken_words(laid: DataFrame, taken: DataFrame) -> DataFrame:
    """Words that the mix takes of every document, repeats counted: ``laid`` with ``taken``."""
    row = LAID_OUT.split(", ")
    none = F.lit(0).cast("long").alias("taken")
    with_words = laid.where("size > 0").select(*row, none)
    totals = taken.select(*row, F.col("words").alias("taken")).unionByName(with_words)
    totals = totals.groupBy(*row).agg(F.sum("taken").alias("taken"))
    return totals.unionByName(laid.where("size = 0").select(*row, none))


def _cut_out(texts: list[str], ranges: list[list[dict]]) -> dict[str, list]:
    """The words of each text that lie in (start, words) ranges; gaps become line breaks."""
    cut = []
    for content, wanted in zip(texts, ranges, strict=True):
        words = [m.span() for m in re.finditer(WORD_PATTERN, content)]
        joined: list[list[int]] = []
        for r in wanted:
            if joined and joined[-1][1] == r["start"]:
                joined[-1][1] += r["words"]
            else:
                joined.append([r["start"], r["start"] + r["words"]])
        cut.append("\n".join(content[words[a][0] : words[b - 1][1]] for a, b in joined))
    return {"text": cut}


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents: one row per document and round, holding the words taken in it.

    Other columns are kept as they are; ``n_chars``, if there is one, is counted anew.
    """
    _, taken, _ = mix(docs, **settings)
    ranges = taken.groupBy("doc_id", "row_hash", "source", "round").agg(
        F.array_sort(F.collect_list(F.struct("start", "words"))).alias("ranges")
    )
    names = docs.columns
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text")).dropDuplicates(["__row", "doc_id", "source"]).alias("d")
    same = (
        (F.col("d.__row") == F.col("t.row_hash"))
        & F.col("d.doc_id").eqNullSafe(F.col("t.doc_id"))
        & F.col("d.source").eqNullSafe(F.col("t.source"))
    )
    mixed = map_runs(
        rows.join(ranges.alias("t"), same).select("d.*", "t.ranges"), ["text", "ranges"], "text string", lambda: _cut_out
    )
    kept = {"n_chars": F.char_length("text").cast("long")}
    return mixed.select(*[kept.get(c, F.col(c)).alias(c) for c in names])
