"""Quality rules: counts of words and lines, and how far a text is from its language.

A text that is long enough and does not mostly repeat itself is compared with
reference histograms of every language: how its characters spread over the Unicode
general categories, and its words over the language's common words.  Distances are
Jensen-Shannon distances (0 equal, 1 nothing in common).  A text is rejected if it
is far from the nearest language in both.

Defined results: words end at ASCII white space.  A null text counts as empty, and
texts under the least length fail.  References are counted on all texts that pass the
length and repetition rules; without any reference, or for a text whose stated
language has none, only those two rules decide.  Repeated rows are judged alike, and
columns named like a new one are replaced.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored
from ledgerloom.llm.texts import bound_batches, code_points, map_runs

SYMBOLS = "#*$%&|<>"
#: Marks that separate words, like blanks, where spellings are counted.
MARKS = b".,;:!?\"'()"
BLANKED = bytes.maketrans(MARKS, b" " * len(MARKS))
#: A common word makes up this share of its language's words, a language this share of all words.
LEAST_SHARE = 0.001


@dataclass(frozen=True)
class Limits:
    """Bounds of the rules; the two distances were set between clean and spoilt labelled texts."""

    least_words: int = 50
    most_repeated: float = 0.5
    characters: float = 0.15
    words: float = 0.38


@lru_cache(maxsize=1)
def categories() -> tuple[list[str], np.ndarray]:
    """Names of the general categories, and the number of each code point's."""
    found = [unicodedata.category(chr(c)) for c in range(0x110000)]
    number = {name: n for n, name in enumerate(sorted(set(found)))}
    return list(number), np.fromiter(map(number.__getitem__, found), np.uint8, len(found))


def repeated_words(words: list[bytes]) -> int:
    """Words covered by runs of three that occur more than once."""
    n = len(words)
    if len(set(zip(words, words[1:], words[2:]))) == max(n - 2, 0):
        return 0
    number = dict(zip(words, range(n), strict=True))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, n)
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    _, triples, counts = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    again = counts[triples] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= again
    return int(covered.sum())


def count_words(text: str) -> dict[str, int]:
    """The counts of a text that the rules use."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - len(raw) + sum(map(len, words)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


def too_short_or_repeated(counts: dict[str, int], limits: Limits) -> bool:
    n = counts["n_words"]
    return n < limits.least_words or counts["n_repeat_words"] > limits.most_repeated * n


def histograms(text: str) -> tuple[np.ndarray, Counter]:
    """Characters by category, and spellings without case and marks."""
    names, numbers = categories()
    spelled = Counter(text.encode("utf-8", "surrogatepass").lower().translate(BLANKED).split())
    return np.bincount(numbers[code_points(text)], minlength=len(names)), spelled


def entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(shares, out=np.zeros(shares.shape), where=shares > 0)).sum(axis=-1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distances of the histograms in the last dimension."""
    a, b = (x / np.maximum(x.sum(axis=-1, keepdims=True), 1) for x in (a, b))
    return np.sqrt(np.maximum(entropy((a + b) / 2) - (entropy(a) + entropy(b)) / 2, 0))


@dataclass(frozen=True)
class References:
    """Histograms by language, a row each; the first entry of ``words`` holds all words that are not common."""

    langs: list[str]
    characters: np.ndarray
    common: list[list[bytes]]
    words: np.ndarray

    def nearest(self, characters: np.ndarray, spelled: Counter) -> tuple[str, float, float]:
        """The language with the least sum of both distances, and these."""
        words = np.zeros(self.words.shape)
        for row, common in zip(words, self.common, strict=True):
            row[1 : len(common) + 1] = [spelled.get(w, 0) for w in common]
        words[:, 0] = spelled.total() - words.sum(axis=1)
        by_characters, by_words = distances(characters, self.characters), distances(words, self.words)
        best = int(np.argmin(by_characters + by_words))
        return self.langs[best], float(by_characters[best]), float(by_words[best])


def references(docs: DataFrame, limits: Limits = Limits(), most_held: int = 200_000) -> References:
    """Histograms of each language from the columns lang and text.

    Tasks add up their own counts and pass them on whenever they hold ``most_held``
    words.  At most 1,000 languages with 1,000 common words each reach the driver.
    """
    bound_batches(docs.sparkSession)

    def rows(held: dict[tuple[str, str], Counter]) -> pa.RecordBatch:
        flat = [(lang, kind, item, n) for (lang, kind), counts in held.items() for item, n in counts.items()]
        columns = zip(*flat, strict=True) if flat else ([],) * 4
        types = (pa.string(), pa.string(), pa.binary(), pa.int64())
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=["lang", "kind", "item", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name.encode() for name in categories()[0]]
        held: dict[tuple[str, str], Counter] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if too_short_or_repeated(count_words(text), limits):
                    continue
                characters, spelled = histograms(text)
                held.setdefault((lang, "words"), Counter()).update(spelled)
                held.setdefault((lang, "characters"), Counter()).update(dict(zip(names, characters.tolist(), strict=True)))
            if sum(map(len, held.values())) > most_held:
                yield rows(held)
                held.clear()
        yield rows(held)

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counted = labelled.mapInArrow(count, "lang string, kind string, item binary, n long")
    counted = stored(counted.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")), "histograms")
    totals = counted.where("kind = 'words'").groupBy("lang").agg(F.sum("n").alias("total"))
    every = totals.agg(F.sum("total")).first()[0] or 0
    # At most 1 / LEAST_SHARE languages, so that they can be broadcast.
    used = F.broadcast(totals.where(F.col("total") >= LEAST_SHARE * every))
    common = (F.col("kind") == "characters") | (F.col("n") >= LEAST_SHARE * F.col("total"))
    found = counted.join(used, "lang").where(common).collect()
    langs = sorted({r["lang"] for r in found})
    characters, common = np.zeros((len(langs), len(categories()[0]))), [[] for _ in langs]
    for r in found:
        if r["kind"] == "characters":
            characters[langs.index(r["lang"]), categories()[0].index(r["item"].decode())] = r["n"]
        else:
            common[langs.index(r["lang"])].append((bytes(r["item"]), r["n"], r["total"]))
    words = np.zeros((len(langs), 1 + max(map(len, common), default=0)))
    for row, known in zip(words, common, strict=True):
        known.sort()
        row[1 : len(known) + 1] = [n for _, n, _ in known]
        row[0] = known[0][2] - row.sum() if known else 1
    return References(langs, characters, [[w for w, _, _ in known] for known in common], words)


MADE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "nearest_lang string, character_distance double, word_distance double, kept boolean"
)


def judge(docs: DataFrame, known: References, limits: Limits = Limits()) -> DataFrame:
    """``docs`` with the counts, distances and verdict of every text in place of the columns text and lang.

    ``base_failed`` texts are too short or repeat themselves; they have no distances.
    """

    def verdict(text: str | None, lang: str | None) -> dict[str, object]:
        text = text or ""
        found = count_words(text)
        failed = too_short_or_repeated(found, limits)
        found |= {"base_failed": failed, "kept": not failed, "nearest_lang": None}
        found |= {"character_distance": None, "word_distance": None}
        if failed or not known.langs or (lang is not None and lang not in known.langs):
            return found
        nearest, by_characters, by_words = known.nearest(*histograms(text))
        found["kept"] = by_characters <= limits.characters or by_words <= limits.words
        return found | {"nearest_lang": nearest, "character_distance": by_characters, "word_distance": by_words}

    def judged(texts: list[str | None], langs: list[str | None]) -> dict[str, list]:
        rows = [verdict(*row) for row in zip(texts, langs, strict=True)]
        return {name.split()[0]: [row[name.split()[0]] for row in rows] for name in MADE.split(", ")}

    return map_runs(docs, ["text", "lang"], MADE, lambda: judged)
