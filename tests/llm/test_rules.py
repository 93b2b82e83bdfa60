import random
import re
from collections import Counter

import pytest

from ledgerloom.llm import rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = text.split("\n")
    again = [i for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i]]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(again), len(covered)


def made_up_text(rng, vocabulary, n):
    return " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus():
    """Two languages of made-up words, odd rows, and texts spoilt on purpose."""
    rng = random.Random(3)
    common = {"aa": ["the", "of", "and", "to"], "bb": ["der", "die", "und", "zu"]}
    words = {k: v * 30 + ["".join(rng.choices("abcdefgh" if k == "aa" else "stuvwxyä", k=6)) for _ in range(400)] for k, v in common.items()}
    rows = [(i, lang, made_up_text(rng, words[lang], rng.randrange(60, 300))) for i, lang in enumerate(["aa", "bb", None] * 40) if lang]
    odd = ["", None, " \n\t ", "a b a b a b a b", "x\ny\nx\n \n \nx", "one two", "a b c\x0bd", "word " * 80, "é|" * 70]
    rows += [(1000 + i, "aa", text) for i, text in enumerate(odd)]
    spoilt = [" ".join(w + "&#%$"[i % 4] * 3 for i, w in enumerate(text.split())) for _, _, text in rows[:10]]
    return rows + [(2000 + i, None, text) for i, text in enumerate(spoilt)]


def test_counts_and_verdicts(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, lang string, text string").selectExpr("*", "1 as kept", "2 as n")
    found = {r["doc_id"]: r for r in rules.judge(docs, rules.references(docs)).collect()}
    assert len(found) == len(corpus)
    for doc_id, _, text in corpus:
        r, want = found[doc_id], brute_counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, text
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r["kept"] == (doc_id < 1000), text
    assert all(found[d]["nearest_lang"] == lang for d, lang, _ in corpus if d < 1000 and lang)


def test_without_references_only_length_and_repetition_decide(spark, corpus):
    docs = spark.createDataFrame([(d, None, t) for d, _, t in corpus], "doc_id long, lang string, text string")
    known = rules.references(docs)
    assert known.langs == []
    assert all(r["kept"] != r["base_failed"] for r in rules.judge(docs, known).collect())
    assert rules.judge(docs.limit(0), known).collect() == []


def test_labelled_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    judged = rules.judge(docs, rules.references(docs)).where("not base_failed").select("doc_id", "kept")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").where("quality is not null")
    rows = judged.join(labels, "doc_id").collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in rows) >= 0.98 * len(rows)
