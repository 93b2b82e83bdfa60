"""Near-duplicate documents by MinHash, a multi-index Hamming join and full sets.

A document's set holds its distinct shingles of five lower-cased words.  Its
signature holds the lowest hash of the set under many hash functions, ``bits``
of each.  Signatures are cut into chunks.  If two differ in at most ``distance``
places, some chunk differs in at most ``distance // chunks`` of them, so every
way to leave out that many places of each chunk makes a key, and the two share
one.  Every pair within the distance thus meets under some key.

Documents that share a key are compared on their full sets, all pairs of a key
at once as a matrix product of set membership, and only the links that join
groups are passed on.  Keys with many documents are split into blocks that meet
pairwise in tasks of bounded size, so no key is capped and none fills one task.

Defined results: A-Z are lower-cased, words end at ASCII white space.  A document
with fewer than five words has its whole sequence as only shingle; one without
words or text has an empty set and links with nothing.  Rows that repeat a doc_id
are each grouped by their own text.  Rows with a null doc_id get a null component
and are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.texts import WordHashes, map_runs, runs
from ledgerloom.session import checkpoint_dir

WORDS = 5


@dataclass(frozen=True)
class Index:
    """Layout of signatures: ``chunks`` chunks of ``places`` hashes of ``bits`` bits.

    The default finds a pair of similarity 0.85 with a probability over 0.99999.
    """

    chunks: int = 8
    places: int = 6
    bits: int = 16
    distance: int = 15

    def left_out(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.places), self.distance // self.chunks))


def shingle_sets(texts: list[str], hashes: WordHashes) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    sets = []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        n = max(len(h) - WORDS + 1, min(len(h), 1))
        mixed = np.full(n, min(len(h), WORDS), np.uint64)
        for k in range(min(len(h), WORDS)):
            mixed = (mixed ^ h[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        sets.append(np.unique(mixed))
    return sets


def signatures(sets: list[np.ndarray], index: Index, seed: int = 7) -> np.ndarray:
    """One row of hashes per non-empty set."""
    count = index.chunks * index.places
    draw = np.random.default_rng(seed)
    factor = draw.integers(1, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    shift = draw.integers(0, 2**63, count, np.uint64)
    rows = np.empty((len(sets), count), np.uint64)
    for a, b in runs([len(s) for s in sets], 50_000):
        joined = np.concatenate(sets[a:b])
        starts = np.cumsum([0] + [len(s) for s in sets[a : b - 1]])
        for k in range(count):
            rows[a:b, k] = np.minimum.reduceat(joined * factor[k] + shift[k], starts)
    rows = (rows ^ (rows >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return rows >> np.uint64(64 - index.bits)


def keys(rows: np.ndarray, index: Index) -> np.ndarray:
    """For each signature, the keys of its chunks with some places left out."""
    found = []
    for chunk in range(index.chunks):
        for out in index.left_out():
            key = np.full(len(rows), hash((chunk, out)) & (2**63 - 1), np.uint64)
            for place in range(index.places):
                if place not in out:
                    key = (key ^ rows[:, chunk * index.places + place]) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
            found.append(key)
    return np.stack(found, axis=1).view(np.int64)


def _describe(index: Index):
    def start():
        hashes = WordHashes()

        def made(texts: list[str | None]) -> dict[str, list]:
            sets = shingle_sets([t or "" for t in texts], hashes)
            some = [s for s in sets if len(s)]
            found = iter(keys(signatures(some, index), index) if some else ())
            return {
                "n_shingles": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                "keys": [next(found) if len(s) else None for s in sets],
            }

        return made

    return start


def _full_sets():
    hashes = WordHashes()
    return lambda texts: {"shingles": [s.tobytes() for s in shingle_sets(texts, hashes)]}


def _linked(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """For each set the first one of its group, where sets within ``percent`` similarity are linked."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[place] > 1
    owner, place = owner[shared], (np.cumsum(times > 1) - 1)[place[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    cuts = np.searchsorted(place, np.arange(0, (place[-1] + 1 if len(place) else 0) + columns, columns))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if b > a:
            has = np.zeros((len(sets), columns), np.float32)
            has[owner[a:b], place[a:b] - k * columns] = 1
            has = has[:, : place[b - 1] - k * columns + 1]
            common += has @ has.T
    common = common.astype(np.int64)
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(links, True)
    group = np.arange(len(sets))
    while True:
        lower = np.where(links, group[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def _confirm(percent: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pd.concat([rest, batch], ignore_index=True)
            task = batch[["key", "low", "high"]].to_numpy()
            cuts = np.flatnonzero((task[1:] != task[:-1]).any(axis=1)) + 1
            last = cuts[-1] if len(cuts) else 0
            yield _confirm_tasks(batch.iloc[:last], cuts[:-1], percent)
            rest = batch.iloc[last:]
        if rest is not None:
            yield _confirm_tasks(rest, [], percent)

    return confirm


def _confirm_tasks(rows: pd.DataFrame, cuts, percent: int) -> pd.DataFrame:
    a, b = [], []
    ids, raw = rows["id"].to_numpy(), rows["shingles"].to_numpy()
    for i, j in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        if j - i > 1:
            group = _linked([np.frombuffer(s, np.uint64) for s in raw[i:j]], percent)
            moved = np.flatnonzero(group != np.arange(j - i))
            a.append(ids[i:j][moved])
            b.append(ids[i:j][group[moved]])
    empty = np.array([], np.int64)
    return pd.DataFrame({"a": np.concatenate([empty, *a]), "b": np.concatenate([empty, *b])})


def near_duplicates(
    docs: DataFrame,
    percent: int = 85,
    index: Index = Index(),
    block_shingles: int = 2_000_000,
    block_documents: int = 500,
) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` / 100 or more.

    ``docs`` needs doc_id and text.  Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (that document itself) per row.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = map_runs(
        docs, ["text"], "n_shingles long, set_id binary, keys array<long>", _describe(index)
    ).checkpoint()

    # Equal sets are one node from here on: the smallest doc_id that has the set.
    known = described.where("doc_id is not null and set_id is not null")
    nodes = known.groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")
    )
    entries = nodes.select("id", "n", F.explode("keys").alias("key"))
    buckets = (
        entries.groupBy("key")
        .agg(
            F.count("*").alias("members"),
            F.sum("n").alias("total"),
            F.bit_xor(F.xxhash64("id")).alias("same"),
            F.min("id").alias("least"),
        )
        .where("members > 1")
        # Keys with the same members would repeat the same comparison.
        .groupBy("members", "total", "same", "least")
        .agg(F.min("key").alias("key"))
    )
    blocks = F.greatest(
        F.ceil(F.col("total") / block_shingles), F.ceil(F.col("members") / block_documents)
    )
    tasks = (
        entries.join(buckets.select("key", blocks.cast("int").alias("blocks")), "key")
        .withColumn("block", F.pmod(F.xxhash64("id", "key"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .checkpoint()
    )
    wanted = tasks.select("id").distinct()
    involved = docs.where("text is not null").withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi")
    sets = map_runs(involved, ["text"], "shingles binary", _full_sets)
    links = (
        tasks.join(sets, "id")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInPandas(_confirm(percent), "a long, b long")
    )
    components = connected_components(links)
    groups = nodes.select("set_id", "id").join(components, "id", "left")
    groups = groups.select("set_id", F.coalesce("component", "id").alias("group"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return described.join(groups, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
