"""Document quality by gradient-boosted trees over text statistics.

Statistics are counted on whole texts.  Trees are grown on histograms of a
bounded labelled sample and laid out as arrays, so that scoring walks all
documents of a batch down one tree level at a time.

Defined results: a null text counts as empty and gets a score like any other.
Without labels of both kinds every document gets the share of good ones (0.5 if
there are no labels at all).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import code_points, letters, map_runs, runs

#: Kinds of characters whose shares are statistics.
KINDS = ("lower", "upper", "digit", "blank", "line break", "sentence mark", "exclamation mark", "bar", "other")
STATISTICS = (
    "log characters",
    "log words",
    "characters per word",
    "share of different words",
    "share of words that repeat the one before",
    "share of words that end in a letter",
    *(f"share of {kind} characters" for kind in KINDS),
)


def _kinds() -> np.ndarray:
    kind = np.full(0x110000, 8, np.uint8)
    kind[letters()] = 0
    kind[[c for c in range(0x110000) if chr(c).isupper()]] = 1
    for characters, number in (("0123456789", 2), (" \t", 3), ("\n\r", 4), (".,;:?'\"()-", 5), ("!", 6), ("|", 7)):
        kind[[ord(c) for c in characters]] = number
    return kind


def statistics(texts: list[str], kinds: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text."""
    rows = np.zeros((len(texts), len(STATISTICS)))
    for a, b in runs([len(t) for t in texts], 1_000_000):
        sizes = np.array([len(t) for t in texts[a:b]])
        owner = np.repeat(np.arange(b - a), sizes)
        counts = np.bincount(owner * len(KINDS) + kinds[code_points("".join(texts[a:b]))], minlength=(b - a) * len(KINDS))
        rows[a:b, 6:] = counts.reshape(b - a, len(KINDS)) / np.maximum(sizes, 1)[:, None]
        rows[a:b, 0] = np.log1p(sizes)
    for i, text in enumerate(texts):
        if words := text.split():
            n = len(words)
            repeats = sum(map(str.__eq__, words, words[1:]))
            ends = sum(map(str.isalpha, [w[-1] for w in words]))
            rows[i, 1:6] = np.log1p(n), len(text) / n, len(set(words)) / n, repeats / n, ends / n
    return rows


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``statistics`` in place of its text."""

    def start():
        kinds = _kinds()
        return lambda texts: {"statistics": list(statistics([t or "" for t in texts], kinds))}

    return map_runs(docs, [text], "statistics array<double>", start)


@dataclass
class Trees:
    """Complete binary trees: node n has the children 2n + 1 and 2n + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - (leaf.size - 1)]
        return 1 / (1 + np.exp(-total))


def grow(
    rows: np.ndarray, good: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2
) -> Trees:
    """Fit trees to labels (1 good, 0 bad) by Newton steps on histograms of binned statistics."""
    features, inner, leaves = rows.shape[1] if rows.size else 1, 2**depth - 1, 2**depth
    share = np.clip(good.mean(), 1e-6, 1 - 1e-6) if len(good) else 0.5
    base = float(np.log(share / (1 - share)))
    grown = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    if not 0 < good.sum() < len(good):
        return grown
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(features)], axis=1)
    cell = binned + np.arange(features) * bins
    total = np.full(len(good), base)
    made = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = good - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(good), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            index = ((node - first)[:, None] * features * bins + cell).ravel()
            g, h = (
                np.bincount(index, np.repeat(v, features), width * features * bins)
                .reshape(width, features, bins)
                .cumsum(axis=2)
                for v in (slope, curve)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            gain = gain[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-9
            f, cut = best // (bins - 1), best % (bins - 1)
            feature[first : first + width] = f
            threshold[first : first + width] = np.where(split, edges[cut, f], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        at = node - inner
        leaf = rate * np.bincount(at, slope, leaves) / (np.bincount(at, curve, leaves) + 1)
        total += leaf[at]
        made.append((feature, threshold, leaf))
    return Trees(*(np.stack(x) for x in zip(*made, strict=True)), base)


def train(labelled: DataFrame, most_rows: int = 20_000) -> Trees:
    """Fit trees to (doc_id, statistics, good) on about ``most_rows`` rows at most, chosen by a hash of doc_id."""
    labelled = labelled.where("good is not null")
    share = min(1.0, most_rows / max(labelled.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = labelled.where(chosen).select("doc_id", "statistics", F.col("good").cast("double"))
    found = sample.toPandas().sort_values("doc_id", kind="stable")
    rows = np.array(found["statistics"].tolist()).reshape(-1, len(STATISTICS))
    return grow(rows, found["good"].to_numpy())


def scorer(trees: Trees):
    """A column function: statistics to the chance (0 to 1) that a document is good."""

    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.array(statistics.tolist())) if len(statistics) else [], dtype=float)

    return score
