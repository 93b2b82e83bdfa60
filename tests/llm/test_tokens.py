
import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import bpe, counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'s", "'", "re", "'ll", " ", "  ", "\n", "a", "é", "1", "!", "s", "\t", "　", "日本", "x'd", "😀", "\x00", " word"]
texts = st.lists(st.sampled_from(PARTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.read_vocabulary())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.lists(texts, max_size=4))
def test_ids_equal_those_of_the_tokenizer_library(vocabulary, library, some):
    packed = vocabulary.encode(some)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [library.encode_ordinary(t) for t in some]
    assert [vocabulary.decode(p).decode() for p in packed] == some


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=80), st.text("etaoinshrdlu", max_size=80))
def test_unseen_words_merge_like_the_library(vocabulary, library, any_text, letters):
    ids = [np.frombuffer(p, "<u4").tolist() for p in vocabulary.encode([any_text, letters])]
    assert ids == [library.encode_ordinary(any_text), library.encode_ordinary(letters)]


def test_long_pre_token(vocabulary, library):
    text = "ab" * 20_000
    assert np.frombuffer(vocabulary.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_tables_with_odd_rows(spark):
    rows = [(1, "It's fine."), (2, ""), (3, None), (None, "It's fine.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as ids")
    found = bpe.decode(bpe.encode(docs)).collect()
    assert sorted(bytes(r["decoded"]) for r in found) == [b"", b"", b"It's fine.", b"It's fine."]
    assert bpe.encode(docs.limit(0)).collect() == []


@settings(max_examples=150, deadline=None)
@given(texts, st.lists(st.tuples(st.integers(0, 200), st.integers(0, 60), texts), max_size=5))
def test_counts_after_edits_equal_a_full_count(vocabulary, text, edits):
    text = text * 8
    state = counts.CountedText(*counts.cut_leaves(["x", text], vocabulary)[1])
    for start, removed, inserted in edits:
        counts.apply_edits([state], [[{"start": start, "removed": removed, "inserted": inserted}]], vocabulary)
        start = min(start, len(text))
        text = text[:start] + inserted + text[start + removed :]
        assert "".join(state.leaves) == text
        assert state.tokens == len(vocabulary.encode([text])[0]) // 4


def test_edits_in_tables(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string")
    counted = counts.count(docs).selectExpr("*", "array(named_struct('start', 4L, 'removed', 3L, 'inserted', '2')) as edits")
    found = {r["doc_id"]: r for r in counts.edit(counted).collect()}
    assert found[1]["text"] == "one 2 three" and found[2]["text"] == "2"
