"""Periodic runs against a search of every period. All texts are made up for the tests."""

import random
from itertools import islice, cycle

import numpy as np
import pytest

from cellnest.llm.repetitions import find_runs, periodic_runs


def all_runs(words, least=2):
    """Every maximal periodic stretch, found by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start >= max(period, least - period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def fibonacci(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def hard_sequence(rng):
    """Few different words, nested periods, or near-periodic pieces that meet."""
    n, root = rng.randrange(300), [rng.randrange(2) for _ in range(rng.randrange(1, 7))]
    kind = rng.randrange(5)
    if kind == 0:
        return [rng.randrange(2 + n % 2) for _ in range(n)]
    if kind == 1:
        return fibonacci(n)
    if kind == 2:
        pieces = []
        while len(pieces) < n:
            pieces += list(islice(cycle(root), rng.randrange(6), rng.randrange(7, 120)))
        return pieces[:n]
    long_root = list(islice(cycle(root), rng.randrange(10, 90)))
    if kind == 3:
        return [1, 0] * rng.randrange(3) + long_root * 5
    words = [rng.randrange(40) for _ in range(n)] + long_root
    return words + words[-rng.randrange(1, len(words) + 1) :] * rng.randrange(1, 4)


@pytest.mark.parametrize("seed", range(20))
def test_runs_equal_those_of_a_full_search(seed):
    rng = random.Random(seed)
    documents = [hard_sequence(rng) for _ in range(rng.randrange(1, 12))]
    got = [[] for _ in documents]
    for document, *run in zip(*find_runs([np.array(d, np.int64) for d in documents])):
        got[document].append(tuple(int(v) for v in run))
    assert got == [all_runs(d) for d in documents]


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_documents(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "na " * 11, "na " * 12, "é b\tc\r\n" * 6, "x " + "a b " * 30_000 + "y"]
    texts += [" ".join(map(str, hard_sequence(rng))) for _ in range(30)]
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(5, texts[5], "mine"), (None, "b " * 20, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = periodic_runs(docs).collect()
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        runs = all_runs(words, 12) if len(words) < 1_000 else [(1, 60_000, 2)]
        want.append((doc_id, len(words), runs, collapsed(words, runs)))
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=key) == sorted(want, key=key)
    assert periodic_runs(docs.where("false")).count() == 0
