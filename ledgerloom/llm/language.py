"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over a reference text.  A text is
then parsed greedily into the longest phrases that occur in the reference; the
language in which it needs the fewest bits of phrases per letter wins.

Only letters count: any run of other characters reads as one gap.  The parse is
vectorised over many stretches of text at once, on the automaton's transitions
laid out as one array.

Defined results: a null text or one without a letter gets ``und`` and score 0.
Between languages that need equally many bits the first by name wins.  Without
any labelled text every document gets ``und``.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.texts import code_points, letters, map_runs, runs

UNKNOWN = "und"
GAP, STRETCH_END, RARE_SYMBOLS, COMMON_SYMBOLS = 0, 1, 14, 48


def references(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 16,
    usual_chars: int = 5_000,
) -> dict[str, str]:
    """Reference text by language, taken from a bounded sample of labelled rows.

    The sample holds at most ``texts_per_language`` different texts of each
    language, all of them whole and chosen by hash.  Texts of more than
    ``usual_chars`` characters are taken only where there are too few others.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang is not null and text is not null"
    )
    order = F.struct((F.length("text") > usual_chars).alias("long"), F.xxhash64("text").alias("hash"))
    rows = rows.select("lang", order.alias("pick"), "text")
    picked = (
        rows.select("lang", "pick")
        .distinct()
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("pick")))
        .where(F.col("place") <= texts_per_language)
    )
    sample = rows.join(F.broadcast(picked), ["lang", "pick"]).groupBy("lang", "pick").agg(F.min("text").alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "pick").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {name: "\n".join(parts) for name, parts in texts.items()}


@lru_cache(maxsize=1)
def _lower_case() -> np.ndarray:
    return np.fromiter(
        (ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x110000)), np.uint32, 0x110000
    )


def _transitions(symbols: np.ndarray, width: int) -> np.ndarray:
    """Suffix automaton of a symbol sequence, as one row of transitions per state.

    An entry holds twice the next state's row offset, plus 1 where the phrase
    could not go on and a new one began with this symbol.
    """
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols.tolist():
        new = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(edges)
                edges.append(edges[q].copy())
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = link[new] = copy
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
        last = new
    fresh = np.ones(width, np.int32)
    for c, to in edges[0].items():
        fresh[c] = to * width * 2 + 1
    table = np.tile(fresh, (len(edges), 1))
    for state, out in enumerate(edges):
        for c, to in out.items():
            table[state, c] = to * width * 2
    table[:, STRETCH_END] = np.arange(len(edges)) * width * 2
    return table.ravel()


class Parser:
    """Counts the phrases that texts need in each language's reference."""

    def __init__(self, reference: dict[str, str]):
        lowered = {name: _lower_case()[code_points(text)] for name, text in sorted(reference.items())}
        counts = Counter(c for points in lowered.values() for c in points[letters()[points]].tolist())
        common = [c for c, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:COMMON_SYMBOLS]]
        points = np.arange(0x110000)
        symbol = np.where(letters(), 2 + points % RARE_SYMBOLS, GAP).astype(np.uint8)
        symbol[common] = 2 + RARE_SYMBOLS + np.arange(len(common))
        self.symbol = symbol[_lower_case()]
        self.width = 2 + RARE_SYMBOLS + len(common)
        self.names, self.tables, self.bits = [], [], []
        for name, text in sorted(reference.items()):
            symbols = self.symbols(text)
            if (symbols != GAP).any():
                self.names.append(name)
                self.tables.append(_transitions(symbols, self.width))
                self.bits.append(np.log2(len(symbols) + 1))

    def symbols(self, text: str) -> np.ndarray:
        symbols = self.symbol[code_points(text)]
        gap = symbols == GAP
        return symbols[~(gap & np.concatenate([[True], gap[:-1]]))] if len(symbols) else symbols

    def bits_per_letter(self, texts: list[str], stretch: int = 256, run_chars: int = 2_000_000) -> np.ndarray:
        """Bits per symbol of each text (row) in each language (column); NaN without a letter.

        Texts are parsed whole, in stretches that end a phrase each in every language alike.
        """
        found = np.full((len(texts), len(self.names)), np.nan)
        for a, b in runs([len(t) for t in texts], run_chars):
            streams = [self.symbols(t) for t in texts[a:b]]
            sizes = np.array([len(s) if s.any() else 0 for s in streams])
            lanes = -(-sizes // stretch)
            if not lanes.sum():
                continue
            grid = np.full(lanes.sum() * stretch, STRETCH_END, np.uint8)
            for at, stream, size in zip((np.cumsum(lanes) - lanes) * stretch, streams, sizes, strict=True):
                grid[at : at + size] = stream[:size]
            columns = np.ascontiguousarray(grid.reshape(-1, stretch).T)
            owner = np.repeat(np.arange(len(streams)), lanes)
            some = sizes > 0
            for k, table in enumerate(self.tables):
                state = np.zeros(len(owner), np.int32)
                phrases = np.zeros(len(owner), np.int32)
                for column in columns:
                    step = table[state + column]
                    phrases += step & 1
                    state = step >> 1
                total = np.bincount(owner, phrases + 1, len(streams))
                found[a:b, k][some] = total[some] * self.bits[k] / sizes[some]
        return found


def identify(docs: DataFrame, reference: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with the columns lang_pred and score.

    ``score`` is 0 when two languages fit equally well and nears 1 as the best
    one needs ever fewer bits than the second; with one known language it is 1.
    """

    def start():
        parser = Parser(dict(sorted(reference.items())))

        def made(texts: list[str | None]) -> dict[str, list]:
            if not parser.names:
                return {"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)}
            bits = parser.bits_per_letter([t or "" for t in texts])
            none = np.isnan(bits[:, 0])
            bits[none] = 1.0
            two = np.sort(np.column_stack([bits, np.full(len(bits), np.inf)]), axis=1)[:, :2]
            names = np.array(parser.names, dtype=object)[bits.argmin(axis=1)]
            names[none] = UNKNOWN
            return {"lang_pred": names, "score": np.where(none, 0.0, 1 - two[:, 0] / two[:, 1])}

        return made

    return map_runs(docs, [text], "lang_pred string, score double", start, keep=True)
