"""Token counts that follow edits without encoding whole texts again.

A text is kept as leaves of a dozen pre-tokens or so, with the characters and
tokens of each.  Sums of both form a segment tree: an edit finds its leaves from
the root down, only these and one unchanged leaf on either side are encoded
again, and sums change along their paths to the root.

Leaves start where a pre-token starts and end in no white space.  Whether a
pre-token starts at some place depends on a few characters around it, which is
why one unchanged leaf on either side is enough context.

Defined results: a null text counts as empty.  Edits apply in order, each to the
text that the ones before have left; places beyond its end mean its end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.llm.bpe import Vocabulary, shared_vocabulary
from ledgerloom.llm.texts import map_runs

PRE_TOKENS = 12
LEAST_CHARS = 16


def cut_leaves(texts: list[str], vocabulary: Vocabulary) -> list[tuple[list[str], list[int]]]:
    """The leaves of each text and their tokens; a text is cut and encoded once."""
    joined, starts, packed, cuts = vocabulary.pieces(texts)
    before = np.cumsum([0, *map(len, packed)]) // 4
    found, begin = [], 1
    for text, first, stop in zip(texts, cuts.tolist(), cuts[1:].tolist(), strict=False):
        at, tokens = starts[first:stop].tolist(), before[first : stop + 1].tolist()
        end, leaves, sizes, last, n = begin + len(text), [], [], 0, PRE_TOKENS
        start = begin
        while n < len(at) and at[n] + LEAST_CHARS <= end:
            if at[n] - start >= LEAST_CHARS and not joined[at[n] - 1].isspace():
                leaves.append(joined[start : at[n]])
                sizes.append(tokens[n] - tokens[last])
                start, last, n = at[n], n, n + PRE_TOKENS
            else:
                n += 1
        found.append(([*leaves, joined[start:end]], [*sizes, tokens[-1] - tokens[last]]))
        begin = end + 1
    return found


class CountedText:
    """A text's leaves under a segment tree of characters and tokens."""

    def __init__(self, leaves: list[str], tokens: list[int]):
        self.leaves = leaves
        self.width = 1 << max(len(leaves) - 1, 0).bit_length()
        padding = [0] * (self.width - len(leaves))
        self.chars = [0] * self.width + [len(x) for x in leaves] + padding
        self.counts = [0] * self.width + list(tokens) + padding
        for sums in (self.chars, self.counts):
            for node in range(self.width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def tokens(self) -> int:
        return self.counts[1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if place >= before + self.chars[node] and self.chars[node + 1]:
                before += self.chars[node]
                node += 1
        return node - self.width, before

    def _near(self, leaf: int, step: int) -> int:
        """The next leaf in use on one side, if there is one."""
        at = leaf + step
        while 0 <= at < len(self.leaves) and not self.leaves[at]:
            at += step
        return at if 0 <= at < len(self.leaves) else leaf

    def _set(self, sums: list[int], leaf: int, value: int) -> None:
        node = self.width + leaf
        change = value - sums[node]
        while node and change:
            sums[node] += change
            node //= 2

    def splice(self, start: int, removed: int, inserted: str) -> tuple[int, str]:
        """Replace ``removed`` characters from ``start`` on.

        Returns the leaf that now holds all text touched, whose tokens are to be
        counted and given to :meth:`settle`, and that text.
        """
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(removed, 0), self.chars[1])
        first = self._near(self._leaf_at(start)[0], -1)
        last = self._near(self._leaf_at(max(end - 1, start))[0], 1)
        last = self._near(last, 1) if end > start else last
        before = self._leaf_start(first)
        old = "".join(self.leaves[first : last + 1])
        new = old[: start - before] + inserted + old[end - before :]
        self.leaves[first : last + 1] = [new] + [""] * (last - first)
        for leaf in range(first, last + 1):
            self._set(self.chars, leaf, len(self.leaves[leaf]))
            self._set(self.counts, leaf, 0)
        return first, new

    def settle(self, leaf: int, tokens: int) -> None:
        self._set(self.counts, leaf, tokens)

    def _leaf_start(self, leaf: int) -> int:
        node, before = self.width + leaf, 0
        while node > 1:
            if node % 2:
                before += self.chars[node - 1]
            node //= 2
        return before

    def state(self) -> tuple[list[int], list[int]]:
        """Characters and tokens of every leaf in use."""
        used = [self.width + i for i, leaf in enumerate(self.leaves) if leaf]
        return [self.chars[i] for i in used], [self.counts[i] for i in used]


def apply_edits(states: list[CountedText], edits: list[list[dict]], vocabulary: Vocabulary) -> list[int]:
    """Apply each text's edits in order; returns the characters encoded again for each.

    The first edits of all texts are encoded together, then the second ones, and so on.
    """
    done = [0] * len(states)
    for turn in range(max(map(len, edits), default=0)):
        turned = [i for i, some in enumerate(edits) if len(some) > turn]
        touched = []
        for i in turned:
            e = edits[i][turn]
            touched.append(states[i].splice(e["start"], e["removed"], e["inserted"] or ""))
        packed = vocabulary.encode([text for _, text in touched])
        for i, (leaf, text), ids in zip(turned, touched, packed, strict=True):
            states[i].settle(leaf, len(ids) // 4)
            done[i] += len(text)
    return done


def count(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """``docs`` with n_tokens, leaf_chars and leaf_tokens, to be kept beside the text."""
    vocabulary = shared_vocabulary(docs.sparkSession, path)

    def start():
        words = vocabulary()

        def made(texts: list[str | None]) -> dict[str, list]:
            found: dict[str, list] = {"n_tokens": [], "leaf_chars": [], "leaf_tokens": []}
            for leaves, tokens in cut_leaves([t or "" for t in texts], words):
                found["n_tokens"].append(sum(tokens))
                found["leaf_chars"].append([len(x) for x in leaves])
                found["leaf_tokens"].append(tokens)
            return found | {text: texts}

        return made

    return map_runs(docs, [text], f"`{text}` string, n_tokens long, leaf_chars array<int>, leaf_tokens array<int>", start)


def edit(counted: DataFrame, edits: str = "edits", text: str = "text", path: str | None = None) -> DataFrame:
    """Apply pending edits to texts and the counts that :func:`count` made.

    ``edits`` names an array of struct(start, removed, inserted), a document's own
    list.  It gives way to ``encoded_chars``: how many characters were encoded again.
    """
    vocabulary = shared_vocabulary(counted.sparkSession, path)

    def start():
        words = vocabulary()

        def made(texts, sizes, tokens, changes) -> dict[str, list]:
            found: dict[str, list] = {c: [] for c in (text, "n_tokens", "leaf_chars", "leaf_tokens", "encoded_chars")}
            states = []
            for old, chars, counts in zip(texts, sizes, tokens, strict=True):
                ends = np.cumsum(chars).tolist()
                leaves = [(old or "")[a:b] for a, b in zip([0, *ends], ends, strict=False)]
                states.append(CountedText(leaves or [""], counts or [0]))
            done = apply_edits(states, [todo or [] for todo in changes], words)
            for state, again in zip(states, done, strict=True):
                row = ("".join(state.leaves), state.tokens, *state.state(), again)
                for column, value in zip(found.values(), row, strict=True):
                    column.append(value)
            return found

        return made

    return map_runs(
        counted,
        [text, "leaf_chars", "leaf_tokens", edits],
        f"`{text}` string, n_tokens long, leaf_chars array<int>, leaf_tokens array<int>, encoded_chars long",
        start,
    )
