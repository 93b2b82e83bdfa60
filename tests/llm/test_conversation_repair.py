import hashlib
import heapq
import random
from itertools import groupby

import pytest

from ledgerloom.llm import repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Search of all edits by cost and letters; rows are (role, text, fault)."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(out)
        steps = [(5, "I", 0, role, (role, "")) for role in ("user", "assistant")]
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                steps.append((extra, "K", 1, role, (role, text)))
                steps += [(1 + extra, "R", 1, r, (r, text)) for r in ("user", "assistant")]
        for more, edit, used, role, message in steps:
            if role[:1] and role[:1] in NEXT[last]:
                heapq.heappush(heap, (cost + more, audit + edit, i + used, role[:1], (*out, message)))


def brute(rows):
    found = {}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2], r[3][:32], hashlib.sha256(r[3].encode()).digest())
    rows = [(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c is not None]
    for conv_id, own in groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        seen, faults, own = set(), [], sorted(own, key=key)
        for _, _, role, text in own:
            end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
            seen.add((role, text))
            faults.append((role, text, fault))
        turns = {t for _, t, _, _ in own if t is not None}
        counts = [sum(f == name for *_, f in faults) for name in ("blank", "duplicate", "truncated")]
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, audit, left = cheapest(faults)
        found[conv_id] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts, illegal, cost, audit, left)
    return found


@pytest.mark.parametrize("segment", [4096, 3])
def test_equals_search_of_all_edits(spark, segment):
    rng = random.Random(segment)
    # The messages are made up, with every kind of fault and a long conversation.
    texts = ["Yes.", "No!", "Why? ", "so", "", " \n", None, "a. b", "Fine.\t", "x" * 40 + ".", "x" * 40 + "!"]
    roles = ["user", "assistant"] * 6 + ["system", "tool", None, ""]
    rows = [
        (conv, rng.choice([None, *range(8)] if conv % 9 == 0 else [turn]), rng.choice(roles), rng.choice(texts))
        for conv in range(150)
        for turn in range(60 if conv == 7 else rng.randrange(1, 9))
    ]
    rows += [(7, 3, "user", "Same.")] * 30 + [(None, 1, "user", "Lost.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as cost")
    report, messages = repair.repair(table, segment=segment)
    left = {}
    for m in messages.orderBy("conv_id", "place").collect():
        left.setdefault(m["conv_id"], []).append((m["role"], m["text"]))
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    found = {r["conv_id"]: (*[r[n] for n in names], left.get(r["conv_id"], [])) for r in report.collect()}
    assert found == brute(rows)


def test_without_messages(spark):
    report, messages = repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == [] and messages.collect() == []


def test_rules_spell_the_sequences():
    rng = random.Random(1)
    sequences = [[0] * 9, [0] * 4, [8, 0, 0, 0, 8]] + [[rng.randrange(3) for _ in range(rng.randrange(1, 30))] for _ in range(80)]
    rules, written = repair.compress(sequences)
    assert rules

    def spell(symbol):
        if symbol < len(repair.SYMBOLS):
            return [symbol]
        return [x for part in rules[symbol - len(repair.SYMBOLS)] for x in spell(part)]

    assert [[x for s in w for x in spell(s)] for w in written] == sequences
    assert sum(map(len, written)) < sum(map(len, sequences)) / 2
