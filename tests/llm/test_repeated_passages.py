"""Removal of repeated passages against a plain Python version. All texts are made up for the tests."""

import random

import pytest

from cellnest.llm import repeated_passages
from cellnest.llm.repeated_passages import without_repeated_passages

LAST = 1 << 80


def removed_by_hand(rows, window):
    first = {}
    split = [(doc_id, (text or "").encode().split()) for doc_id, text, *_ in rows]
    for doc_id, words in split:
        for i in range(len(words) - window + 1):
            passage = tuple(words[i : i + window])
            first[passage] = min(first.get(passage, LAST), LAST if doc_id is None else doc_id)
    result = []
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < (LAST if doc_id is None else doc_id):
                gone |= set(range(i, i + window))
        result.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    passages = [[f"p{rng.randrange(10**6)}" for _ in range(n)] for n in (12, 13, 14, 30, 200)]
    texts = [None, "", " \n ", "one two", "same words " * 40, "same words " * 41, "é" + " long" * 50_000]
    for _ in range(150):
        words = [f"w{rng.randrange(3_000)}" for _ in range(rng.randrange(80))]
        for passage in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        texts.append("\t".join(words))
    # One passage in most documents.
    texts += [" ".join(passages[3]) + f" {i}" for i in range(200)]
    ids = rng.sample(range(-500, 10**6), len(texts))
    made = [(i, t, "extra", 1) for i, t in zip(ids, texts)]
    return made + [made[20], made[-1], (None, texts[30], None, None), (None, texts[-1], None, None)]


@pytest.mark.parametrize("section_bytes, window", [(20_000, 13), (40, 13), (400, 2)])
def test_removed_words_equal_a_plain_search(spark, rows, monkeypatch, section_bytes, window):
    monkeypatch.setattr(repeated_passages, "SECTION_BYTES", section_bytes)
    docs = spark.createDataFrame(rows, "doc_id long, text string, _part string, _row int").repartition(3)
    got = without_repeated_passages(docs, window, keep=["doc_id", "_part"]).drop("_part").collect()
    assert sorted(map(tuple, got), key=str) == removed_by_hand(rows, window)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_passages(docs).collect() == []
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, without_repeated_passages(blank).collect())) == [(1, 0, 0, ""), (2, 0, 0, "")]
