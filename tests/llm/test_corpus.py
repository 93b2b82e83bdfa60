import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import language, mixing, neardup, pii, quality, quotes, simhash, topk
from ledgerloom.llm.jobs import pseudonym_secret


def brute_groups(rows, percent=85):
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {d: (len(sets[d]), root(d)) for d in sets}


@pytest.mark.parametrize("block", [500, 7])
def test_near_duplicates_equal_brute_force(spark, block):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in (120, 60, 400, 8)]
    rows = []
    for doc in range(160):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(9999)}"
        rows.append((doc * 3, " ".join(words)))
    rows += [(1000, ""), (1001, None), (1002, "one two"), (1003, "ONE\ttwo"), (1004, "two one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as keys", "1 as set_id")
    found = neardup.near_duplicates(docs, block_documents=block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f")], "doc_id long, text string")
    assert neardup.near_duplicates(docs.limit(0)).collect() == []
    found = {r["doc_id"]: (r["component_id"], r["kept"]) for r in neardup.near_duplicates(docs).collect()}
    assert found == {None: (None, True), 7: (7, True)}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = rng.integers(-300, 300, (230, 20))
    rows[50:60] = rows[0]  # ties
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(900, None), (901, [None] * 20), (None, [1] * 20)]
    vectors = spark.createDataFrame(data, "vec_id long, vector array<long>")
    found = topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, block_rows=64).collect()
    got = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found)
    want = []
    for q in range(0, 230, 50):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((np.arange(230), -scores)) if i != q][:5]
        want += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert got == want


# Personal data below is made up for the test.
def test_pseudonyms_keep_formats_and_links(spark):
    rows = [
        "mail ann.b12@mail.example.com, card 4068516892505468 and 4068516892505467",
        "ann.b12@mail.example.com! ip 24.243.215.198 not 999.1.1.1",
        "born 1990-02-28 not 1990-02-30, call +1 (743) 555-3824",
        None,
        "",
        "nothing here: 12 of 2024",
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "i int, text string")
    changed = docs.select("i", pii.pseudonymised(F.col("text"), "key")["text"].alias("t"))
    t = [r["t"] for r in changed.orderBy("i").collect()]
    again = [r["t"] for r in changed.orderBy("i").collect()]
    assert t == again and t[3:] == rows[3:]
    assert t[0].split(",")[0].removeprefix("mail ") == t[1].split("!")[0] != "ann.b12@mail.example.com"
    card = t[0].split("card ")[1].split(" ")[0]
    doubled = [int(c) * (2 if i % 2 else 1) for i, c in enumerate(reversed(card))]
    assert card != "4068516892505468" and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    assert t[0].endswith("4068516892505467") and t[1].endswith("not 999.1.1.1") and "not 1990-02-30," in t[2]
    assert "1990-02-28" not in t[2] and "555-3824" not in t[2] and "+1 (" in t[2]


def test_neighbouring_values_are_all_replaced(spark):
    # All values are made up for this test.
    values = {
        "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005", "6304 0000 0000 0012 344", "41111111 11111111"],
        "ipv4": ["97.51.17.173"],
        "phone": ["555-123-4567", "(555) 123-4567", "+1 555 123 4567", "+44 20 7946 0958"],
        "date": ["2020-01-01", "12/25/2021"],
        "email": ["ann@mail.example.com"],
        None: ["12/25", "7", "x"],
    }
    known = [(kind, v) for kind, found in values.items() for v in found]
    rows = [(f"{a} {b}", [k for k in (j, m) if k]) for j, a in known for m, b in known]
    rows.append(("411 11 11 11 11 11 111", ["card"]))
    docs = spark.createDataFrame(rows, "t string, kinds array<string>")
    found = docs.select("t", "kinds", pii.pseudonymised(F.col("t"), "key").alias("new")).collect()
    assert [(r["t"], r["new"]["kinds"]) for r in found if r["new"]["kinds"] != r["kinds"]] == []
    private = [v for kind, v in known if kind not in (None, "email")]
    assert [r["t"] for r in found if any(v in r["new"]["text"] for v in private)] == []


def test_pseudonyms_are_a_permutation(spark):
    days = spark.range(0, 65_536, 16).selectExpr("cast(date_add(date'1900-01-01', cast(id as int)) as string) as d")
    changed = days.select(pii.pseudonymised(F.col("d"), "key")["text"].alias("d"))
    assert changed.distinct().count() == days.count()


def test_dates_of_all_years_are_replaced(spark):
    start, end = -693_595, 2_958_463  # 0001-01-01 and 9999-12-31, in days from 1900-01-01
    days = spark.range(start, end + 1).where(f"id % 97 = 0 or id in ({start}, -1, 0, 65535, 65536, {end})")
    days = days.selectExpr("cast(date_add(date'1900-01-01', cast(id as int)) as string) as d")
    changed = days.select("d", pii.pseudonymised(F.col("d"), "key")["text"].alias("new"))
    row = changed.select(F.count("*"), F.countDistinct("new"), F.count_if(F.col("d") == F.col("new")), F.count(F.expr("try_cast(new as date)")), F.min("d"), F.max("d")).first()
    assert row[0] == row[1] == row[3] and row[2] < 5 and row[4:] == ("0001-01-01", "9999-12-31")


def test_languages(spark):
    spoken = {"xx": "lorem ipsum dolor sit amet ", "yy": "kata bunga rumah jalan besar "}
    rows = [(name, text * 5) for name, text in spoken.items()] * 3 + [(None, "zzz")]
    reference = language.references(spark.createDataFrame(rows, "lang string, text string"))
    asked = [("dolor amet lorem",), ("rumah bunga 77",), ("123 --",), (None,), ("",)]
    docs = spark.createDataFrame(asked, "text string")
    found = language.identify(docs, reference).collect()
    assert [r["lang_pred"] for r in found] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}


def test_targets_are_capped_and_reshared():
    assert mixing.targets([100, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.targets([0, 10], [3, 1], 1.5, 2) == pytest.approx([0, 15])
    assert mixing.targets([], [], 1.5, 2) == []


def test_permutation_of_blocks():
    for n in (1, 2, 5, 64, 1000):
        index = np.arange(n)
        assert sorted(mixing.permuted(index, np.full(n, n), np.full(n, 3))) == index.tolist()


def test_mix_meets_targets(spark):
    rows = [(i, "ab"[i % 7 == 0] if i % 11 else None, "w " * (i % 90)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, "a", None), (5, "a", "w")], "doc_id long, source string, text string")
    laid, taken, sources = mixing.mix(docs, block_words=8)
    words = mixing.taken_words(laid, taken)
    found = words.collect()
    assert len(found) == 402 and all(r["taken"] <= 2 * r["size"] for r in found)
    got = {r["source"]: r["t"] for r in words.groupBy("source").agg(F.sum("taken").alias("t")).collect()}
    for s in sources.collect():
        assert got[s["source"]] == pytest.approx(s["target"], rel=0.03)
    whole = mixing.mixed_documents(docs, block_words=8).select(F.sum(F.regexp_count("text", F.lit(r"\w+")))).first()[0]
    assert whole == sum(got.values())


def test_trees_learn_a_rule():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 4))
    good = ((rows[:, 1] > 0.4) & (rows[:, 2] < 0.7)).astype(float)
    trees = quality.grow(rows[:2000], good[:2000])
    assert ((trees.score(rows[2000:]) > 0.5) == good[2000:]).mean() > 0.97
    assert quality.grow(rows, np.ones(3000)).score(rows[:2]).min() > 0.99
    assert quality.grow(np.empty((0, 0)), np.empty(0)).score(rows[:2]).tolist() == [0.5, 0.5]


def test_fingerprints_and_their_neighbours(spark):
    rng = random.Random(6)
    words = [f"w{rng.randrange(999)}" for _ in range(300)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:-2]), "", None, " ".join(reversed(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r["i"]: (r["high"], r["low"]) for r in simhash.with_fingerprints(docs, "i", "text").collect()}
    assert found[0] == found[1] and found[3] == found[4]

    def apart(a, b):
        return sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b, strict=True))

    assert apart(found[0], found[2]) < 20 < apart(found[0], found[5])
    base = (rng.getrandbits(63), rng.getrandbits(63))
    near = [base] + [tuple(p ^ (1 << b) if half == n else p for n, p in enumerate(base)) for half in (0, 1) for b in (0, 31, 62)]
    near += [(base[0] ^ 7, base[1] ^ 1), (base[0] ^ 9, base[1])]
    table = spark.createDataFrame(near, "high long, low long")
    pairs = {((r[0], r[1]), (r[2], r[3])) for r in simhash.near_fingerprints(table, 3).collect()}
    assert pairs == {(a, b) for a in near for b in near if 0 < apart(a, b) <= 3}


# Messages below are made up for the test.
def test_threads_follow_quotes(spark):
    # The turns are made up for this test.
    rows = [
        (1, 0, "user", "Where is it?"),
        (1, 1, "user", "Another matter."),
        (1, 2, "bot", "Over there.\n> where  is it?"),
        (1, 3, "user", "> Over there.\n>> Where is it?\nThanks!"),
        (1, 4, None, "> never written\nHm."),
        (1, 5, "bot", None),
        (2, 0, "user", "> Where is it?\nNot this one."),
    ]
    messages = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["turn"]): r for r in quotes.threads(messages).collect()}
    assert {k: (r["reply_to"], r["thread"], r["depth"]) for k, r in found.items()} == {
        (1, 0): (None, 0, 0),
        (1, 1): (None, 1, 0),
        (1, 2): (0, 0, 1),
        (1, 3): (2, 0, 2),
        (1, 4): (None, 4, 0),
        (1, 5): (None, 5, 0),
        (2, 0): (None, 0, 0),
    }
    assert found[1, 3]["text"] == "Thanks!" and found[1, 3]["formatted"] == "<|user|>\nThanks!"


def test_long_threads_and_no_messages(spark):
    # Made-up turns: each of 70 quotes the one before, so replies lead back to the first.
    rows = [(7, n, "user", f"note {n}\n> note {n - 1}") for n in range(70)] + [(8, 0, "user", "note 3")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["turn"]): (r["reply_to"], r["thread"], r["depth"]) for r in quotes.threads(messages).collect()}
    assert found == {(7, n): (n - 1 if n else None, 0, n) for n in range(70)} | {(8, 0): (None, 0, 0)}
    assert quotes.threads(messages.limit(0)).collect() == []


def test_every_message_stays(spark):
    # Made-up turns: two messages share turn 0, some have no turn or conversation, one row is repeated.
    rows = [
        (1, 0, "user", "First."),
        (1, 0, "user", "Second."),
        (1, 0, "user", None),
        (1, 1, "bot", "Yes.\n> Second."),
        (1, None, "bot", "Lost.\n> First."),
        (1, None, "bot", None),
        (None, 1, "bot", "Stray."),
    ]
    messages = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")
    found = quotes.threads(messages).collect()
    assert sorted(r["text"] for r in found) == ["", "", "First.", "Lost.", "Second.", "Stray.", "Yes."]
    by_text = {r["text"]: r for r in found}
    reply, second = by_text["Yes."], by_text["Second."]
    assert reply["reply_to_message"] == reply["thread_message"] == second["message"] != by_text["First."]["message"]
    assert all(r["thread_message"] == r["message"] and r["depth"] == 0 for r in found if r["text"] != "Yes.")


def test_quotes_of_parts_of_a_message(spark):
    # Made-up turns that quote one line, answer between quotes, leave a blank line unmarked or wrap a paragraph anew.
    rows = [
        (1, 0, "user", "Hello,\nthe red door is stuck.\n\nThe key turns, but\nnothing moves."),
        (1, 1, "user", "Hello,\nanother matter."),
        (1, 2, "bot", "> the red door is stuck.\nSince when?"),
        (1, 3, "bot", "> Hello,\nHi!\n> another matter.\nWhich?"),
        (1, 4, "bot", "> Hello,\n> the red door is stuck.\n\n> The key turns, but\n> nothing moves.\nOil it."),
        (1, 5, "bot", "> The key\n> turns, but nothing\n> moves.\nOil the lock."),
        (1, 6, "bot", "> Hello,\nHello to you."),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["turn"]: r["reply_to"] for r in quotes.threads(messages).collect()}
    assert found == {0: None, 1: None, 2: 0, 3: 1, 4: 0, 5: 0, 6: 0}


def test_pipeline_drops_near_copies(spark):
    words = [f"w{i}" for i in range(50)]
    copy = [*words[:-4], "a", "b", "c", "d"]  # shares 42 of 50 shingles: 84 percent
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, "one more")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_without_labels_nothing_is_lost(spark):
    rows = [(1, "Some words here.", None, "a", 16), (2, None, None, "b", None), (3, "", None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 3
    counted = quality.with_statistics(docs.select("doc_id", "text"))
    for few in (counted.limit(0), counted):
        trees = quality.train(few.withColumn("good", F.lit(None).cast("int")))
        assert {r[0] for r in counted.select(quality.scorer(trees)("statistics")).collect()} == {0.5}


def test_sessions_draw_their_own_pseudonym_key(spark):
    one, other = spark.newSession(), spark.newSession()
    assert pseudonym_secret(one) == pseudonym_secret(one) != pseudonym_secret(other)
    one.conf.set("spark.ledgerloom.pseudonym.secret", "made up for the test")
    assert pseudonym_secret(one) == "made up for the test"
