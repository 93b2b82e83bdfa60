"""Byte-level BPE encoding and decoding of whole texts.

A text is first cut into pre-tokens (words, numbers, runs of symbols, white
space, English contractions), then each pre-token's bytes are merged by rank.

Cutting needs no regular expression.  Every code point has a class, every class
is a function on the five states of a small automaton, and composing these
functions is associative: a doubling scan over the classes of a whole batch
gives the state before each code point, from which the cuts follow.  Pre-tokens
recur, so merged results are cached.

Defined results: a null text is encoded like an empty one, to no ids.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.texts import code_points, map_runs, runs

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Pre-tokens of up to this many bytes are merged together and remembered.
SHORT_BYTES = 64

# Classes of code points.  SHORT and LONG mark an apostrophe that one letter
# ('s 't 'm 'd) or two ('re 've 'll) would make a contraction.
END, LETTER, NUMBER, OTHER, BLANK, SPACE, SHORT, LONG = range(8)
# States before a code point: an apostrophe here belongs to a run of symbols;
# it would open a pre-token; one or two letters of a contraction are due; a
# contraction has just ended.
INSIDE, FRESH, ONE_DUE, TWO_DUE, ENDED = range(5)
_NEXT_STATE = {
    END: (FRESH,) * 5,
    LETTER: (FRESH, FRESH, ENDED, ONE_DUE, FRESH),
    NUMBER: (FRESH,) * 5,
    OTHER: (INSIDE,) * 5,
    BLANK: (INSIDE,) * 5,
    SPACE: (FRESH,) * 5,
    SHORT: (INSIDE, ONE_DUE, INSIDE, INSIDE, ONE_DUE),
    LONG: (INSIDE, TWO_DUE, INSIDE, INSIDE, TWO_DUE),
}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class by code point, as the Unicode tables of the tokenizer library have it.

    The library is asked which code points each property matches, so that both
    agree whatever version of Unicode is installed.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    blocks = [range(a, a + 0x800) for a in range(0, 0x110000, 0x800) if a != 0xD800]  # without surrogates
    single_bytes = {bytes([i]): i for i in range(256)}
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        matcher = tiktoken.Encoding("property", pat_str=pattern + "+", mergeable_ranks=single_bytes, special_tokens={})
        for block in blocks:
            table[code_points(bytes(matcher.encode_ordinary("".join(map(chr, block)))).decode())] = kind
    table[ord(" ")] = BLANK
    return table


@lru_cache(maxsize=1)
def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of classes can make: their composition table and their values.

    Function i < 8 is that of class i; ``table[i, j]`` is "first i, then j".
    """
    functions = [_NEXT_STATE[c] + (c,) for c in range(8)]  # the last item keeps equal classes apart
    known = {f: i for i, f in enumerate(functions)}
    pairs: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):
        done = len(functions)
        for i in range(done):
            for j in range(done):
                if (i, j) not in pairs:
                    made = tuple(functions[j][s] for s in functions[i][:5]) + (-1,)
                    if made not in known:
                        known[made] = len(functions)
                        functions.append(made)
                    pairs[i, j] = known[made]
    table = np.zeros((len(functions), len(functions)), np.uint8)
    for (i, j), k in pairs.items():
        table[i, j] = k
    return table, np.array([f[:5] for f in functions], np.uint8)


def _states_before(classes: np.ndarray) -> np.ndarray:
    """The automaton's state before each position; ``classes`` starts with END."""
    table, values = _compositions()
    constant = (values == values[:, :1]).all(axis=1)
    reach = classes.copy()
    open_at, step = np.flatnonzero(~constant[reach]), 1
    while len(open_at):
        reach[open_at] = table[reach[open_at - step], reach[open_at]]
        open_at, step = open_at[~constant[reach[open_at]]], step * 2
        open_at = open_at[open_at >= step]
    before = np.empty_like(reach)
    before[0], before[1:] = FRESH, values[reach[:-1], FRESH]
    return before


def pre_token_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """Cut texts into pre-tokens.

    Returns the texts joined (one character before each and one after the last),
    the places in it where pre-tokens start, and the places of those characters.
    """
    joined = "\n" + "\n".join(texts) + "\n"
    codes = code_points(joined)
    ends = np.cumsum([0] + [len(t) + 1 for t in texts])
    kind = _classes()[codes]
    kind[ends] = END
    marks = np.flatnonzero((codes[:-2] == ord("'")) & (kind[:-2] == OTHER))
    first, second = codes[marks + 1], codes[np.minimum(marks + 2, len(codes) - 1)]
    is_short = np.isin(first, [ord(c) for c in "stmd"])
    is_long = ((second == ord("e")) & ((first == ord("r")) | (first == ord("v")))) | (
        (first == ord("l")) & (second == ord("l"))
    )
    kind[marks[is_short]], kind[marks[is_long]] = SHORT, LONG
    state = _states_before(kind)

    before, after = np.roll(kind, 1), np.roll(kind, -1)
    blank_before = before == BLANK
    symbol = (kind == OTHER) | (kind >= SHORT)
    symbol_before = (before == OTHER) | (before >= SHORT)
    white, white_before = (kind == BLANK) | (kind == SPACE), blank_before | (before == SPACE)
    white_after = (after == BLANK) | (after == SPACE) | (after == END)
    due = (state == ONE_DUE) | (state == TWO_DUE)
    starts = (
        ((kind == LETTER) & ~blank_before & ~due & ((before != LETTER) | (state == ENDED)))
        | ((kind == NUMBER) & ~blank_before & (before != NUMBER))
        | (symbol & ~blank_before & ~symbol_before)
        | (white & (~white_before | ~white_after))
    )
    return joined, np.flatnonzero(starts), ends


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: always merge the adjacent pair of lowest rank, leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 200:
        return _merge_long(piece, ranks)
    rank, none = ranks.get, len(ranks) + 256
    cuts = list(range(len(piece) + 1))
    pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]  # by first part
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(piece[cuts[i] : cuts[i + 2]], none)
        if i:
            pairs[i - 1] = rank(piece[cuts[i - 1] : cuts[i + 1]], none)
    return [ranks[piece[i:j]] for i, j in zip(cuts, cuts[1:], strict=False)]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges taken from a heap, which keeps very long pre-tokens at n log n."""
    n = len(piece)
    end = list(range(1, n + 1))  # end of the part that starts at i; 0 once it is merged away
    previous = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, to = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != to:
            continue
        end[i], end[middle] = to, 0
        if to < n:
            previous[to] = i
            if (r := ranks.get(piece[i : end[to]])) is not None:
                heapq.heappush(heap, (r, i, end[to]))
        if (left := previous[i]) >= 0 and (r := ranks.get(piece[left:to])) is not None:
            heapq.heappush(heap, (r, left, to))
    parts, i = [], 0
    while i < n:
        parts.append(ranks[piece[i : end[i]]])
        i = end[i]
    return parts


class PairMerges:
    """The same merges for many short pre-tokens at once.

    Every pre-token is a row of part ids.  A round merges the leftmost pair of
    lowest rank in each row; rows without a pair left are done.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        keys, merged = array("q"), array("i")
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    keys.append(left * (self.none + 1) + right)
                    merged.append(rank)
        order = np.argsort(keys)
        self.keys = np.append(np.array(keys, np.int64)[order], np.iinfo(np.int64).max)
        self.merged = np.append(np.array(merged, np.int32)[order], np.int32(self.none))
        self.single = np.array([ranks[bytes([b])] for b in range(256)] + [self.none], np.int32)
        every = np.arange(257)
        self.bytes_merged = self.ranks(self.single[every[:, None]], self.single[every[None, :]])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of what two parts make together; ``none`` if they cannot merge."""
        key = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.merged[at], self.none).astype(np.int32)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each pre-token."""
        sizes = np.array([len(p) for p in pieces])
        found: list[bytes] = [b""] * len(pieces)
        order = np.argsort(sizes, kind="stable")
        for part in np.split(order, np.arange(4096, len(order), 4096)):
            self._merge_rows(part, [pieces[i] for i in part.tolist()], sizes[part], found)
        return found

    def _merge_rows(self, row: np.ndarray, pieces: list[bytes], sizes: np.ndarray, found: list[bytes]) -> None:
        column = np.arange(sizes.max(initial=0) + 1)
        raw = np.full((len(row), len(column)), 256, np.int64)
        raw[column < sizes[:, None]] = np.frombuffer(b"".join(pieces), np.uint8)
        parts, pair = self.single[raw], self.bytes_merged[raw[:, :-1], raw[:, 1:]]
        while len(row):
            at = pair.argmin(axis=1)
            lowest = pair[np.arange(len(row)), at]
            more = lowest < self.none
            if not more.all():
                done = parts[~more]
                used = done < self.none
                packed, end = done[used].astype("<u4").tobytes(), 0
                for i, n in zip(row[~more].tolist(), (4 * used.sum(axis=1)).tolist(), strict=True):
                    found[i] = packed[end : end + n]
                    end += n
                row, parts, pair, at, lowest = row[more], parts[more], pair[more], at[more], lowest[more]
            every = np.arange(len(row))
            behind = column[:-1] > at[:, None]
            parts[every, at] = lowest
            parts[:, :-1] = np.where(behind, parts[:, 1:], parts[:, :-1])
            pair[:, :-1] = np.where(behind[:, :-1], pair[:, 1:], pair[:, :-1])
            pair[every, at] = self.ranks(lowest, parts[every, at + 1])
            inner = every[at > 0]
            before = at[inner] - 1
            pair[inner, before] = self.ranks(parts[inner, before], lowest[inner])


class Vocabulary:
    """Ranks of a byte-level vocabulary, with the encoder and decoder that use them."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.uint32)
        self.merges = PairMerges(self.ranks)
        self.known: dict[str, bytes] = {}

    def pieces(self, texts: list[str], most_known: int = 400_000) -> tuple[str, np.ndarray, list[bytes], np.ndarray]:
        """Cut texts into pre-tokens and encode these.

        Returns the texts joined, the places in it where pre-tokens start, their
        packed ids, and for each text the number of pre-tokens before it (and all,
        at the end).  What was merged is kept for later texts, up to about
        ``most_known`` pre-tokens.
        """
        joined, starts, ends = pre_token_starts(texts)
        cuts = np.searchsorted(starts, ends)
        stops = np.append(starts[1:], 0)
        some = np.flatnonzero(np.diff(cuts))
        stops[cuts[some + 1] - 1] = ends[some + 1]
        cut = [joined[i:j] for i, j in zip(starts.tolist(), stops.tolist(), strict=False)]
        if len(self.known) > most_known:
            self.known.clear()
        known = self.known
        new = [(p, p.encode("utf-8", "surrogatepass")) for p in set(cut) if p not in known]
        short = [(p, raw) for p, raw in new if len(raw) <= SHORT_BYTES and raw not in self.ranks]
        known.update(zip([p for p, _ in short], self.merges.merge([raw for _, raw in short]), strict=True))
        rest = [(p, raw) for p, raw in new if p not in known]
        known.update((p, array("I", merge(raw, self.ranks)).tobytes()) for p, raw in rest)
        packed = list(map(known.__getitem__, cut))
        for p, raw in rest:
            if len(raw) > SHORT_BYTES:
                del known[p]
        return joined, starts, packed, cuts

    def encode(self, texts: list[str], run_chars: int = 500_000) -> list[bytes]:
        """Ids of each text, packed as little-endian unsigned 32-bit integers."""
        found = []
        for a, b in runs([len(t) for t in texts], run_chars):
            _, _, packed, cuts = self.pieces(texts[a:b])
            found += [b"".join(packed[i:j]) for i, j in pairwise(cuts.tolist())]
        return found

    def offsets(self, packed: bytes) -> bytes:
        """Where each token ends in the text's bytes, packed like the ids."""
        return np.cumsum(self.lengths[np.frombuffer(packed, "<u4")], dtype=np.uint32).astype("<u4").tobytes()

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a rank file; by default the multilingual one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb") as f:
        return f.read()


def shared_vocabulary(spark: SparkSession, path: str | None = None) -> Callable[[], Vocabulary]:
    """Read a rank file (a megabyte or so) once and broadcast it; each task calls the result once.

    What a task's vocabulary has merged goes with the task, as workers are used again by others.
    """
    content = spark.sparkContext.broadcast(read_vocabulary(path))
    return lambda: Vocabulary(content.value)


def encode(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """``docs`` with the columns ids and ends in place of its text.

    ``ids`` are the token ids and ``ends`` the byte offsets where tokens end,
    both packed as little-endian unsigned 32-bit integers.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, path)

    def start():
        words = vocabulary()

        def made(texts: list[str | None]) -> dict[str, list]:
            ids = words.encode([t or "" for t in texts])
            return {"ids": ids, "ends": [words.offsets(i) for i in ids]}

        return made

    return map_runs(docs, [text], "ids binary, ends binary", start)


def decode(encoded: DataFrame, ids: str = "ids", path: str | None = None) -> DataFrame:
    """``encoded`` with the column decoded, the bytes of the text, in place of its packed ids; null stays null."""
    vocabulary = shared_vocabulary(encoded.sparkSession, path)

    def start():
        words = vocabulary()
        return lambda packed: {"decoded": [None if i is None else words.decode(i) for i in packed]}

    return map_runs(encoded, [ids], "decoded binary", start)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
