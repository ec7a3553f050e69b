"""Periodic runs in documents: stretches of words that repeat with a fixed period.

A run is a maximal stretch whose words recur every ``period`` words, at least twice
in full.  All runs of a block of documents are found together:

1. Periods up to ``SHORT_PERIOD`` show by comparing every word with the one that many
   words before it.
2. Longer periods are sought at dyadic scales.  At each scale, minimum hashes select
   positions so that equal surroundings are selected alike and every stretch has
   a selected position, unless its own period is small (a string synchronising
   set).  Two selected positions with equal surroundings propose their distance as
   a period.
3. Highly periodic regions have no selected positions.  Longer runs made of two such
   regions start where these meet, so neighbouring regions of one small period
   propose the remaining periods.

Each proposal is extended as far as its words agree; what then covers two periods is a run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellnest.llm.common import WordNumbers

SHORT_PERIOD = 11
# Documents are searched together in blocks of about this many characters.
BLOCK_CHARS = 1 << 21
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_NONE = ~np.uint64(0)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M2
    return x ^ (x >> np.uint64(27))


def _extend(names: list[np.ndarray], i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from ``i`` and from ``j`` on are equal, or how many before them (``i < j``)."""
    found = np.zeros(len(i), np.int64)
    for level in reversed(range(len(names))):
        name, size, live = names[level], 1 << level, np.arange(len(i))
        while len(live):
            shift = -found[live] - size if back else found[live]
            a, b = i[live] + shift, j[live] + shift
            inside = (a >= 0) & (b < len(name))
            live = live[inside][name[a[inside]] == name[b[inside]]]
            found[live] += size
    return found


class _Runs:
    """The runs found so far as arrays ``start, end, period``; of equal stretches the smallest period stays."""

    def __init__(self) -> None:
        self.start = self.end = self.period = np.zeros(0, np.int64)

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        start, end, period = (np.concatenate(c) for c in ((self.start, start), (self.end, end), (self.period, period)))
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        self.start, self.end, self.period = start[new], end[new], period[new]

    def add_proposals(self, names: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> None:
        """Extend each pair of positions, one period apart, to the whole run around it, if there is one."""
        before, after = _extend(names, i, j, back=True), _extend(names, i, j)
        run = before + after >= j - i
        self.add((i - before)[run], (j + after)[run], (j - i)[run])

    def regions(self, most: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``start, end, period`` of the runs with a period up to ``most`` and at least ``length`` words."""
        kept = (self.period <= most) & (self.end - self.start >= length)
        return self.start[kept], self.end[kept], self.period[kept]


def _add_short_periods(runs: _Runs, words: np.ndarray) -> None:
    for period in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        start, end = edges[::2], edges[1::2]
        whole = end - start >= period
        runs.add(start[whole], end[whole] + period, np.full(whole.sum(), period))


def _selected(name: np.ndarray, size: int, runs: _Runs) -> np.ndarray:
    """Positions whose next ``2 * size`` words alone decide that they are selected, with no large gaps.

    A position is selected if the smallest hash of the ``size``-word stretches up to
    ``size`` words on is that of the first or of the last one.  Stretches inside a
    highly periodic region take no part.
    """
    start, end, _ = runs.regions(size // 3, size)
    if len(start):
        steps = np.zeros(len(name) + 1, np.int64)
        np.add.at(steps, np.minimum(start, len(name)), 1)
        np.add.at(steps, np.minimum(end - size + 1, len(name)), -1)
        name = np.where(np.cumsum(steps[:-1]) > 0, _NONE, name)
    least, width = name, 1
    while width < size:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least < _NONE) & ((least == name[:-size]) | (least == name[size:])))


def _equal_surroundings(positions: np.ndarray, around: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions with equal surroundings that are 3 to 6 times ``size`` apart.

    Surroundings with a selected position recur at most every ``size / 3`` words, so no
    position has more than 18 partners.
    """
    order = np.argsort(around, kind="stable")
    positions, around = positions[order], around[order]
    pairs, lag = [], 1
    while lag < len(positions):
        gap = positions[lag:] - positions[:-lag]
        near = (around[lag:] == around[:-lag]) & (gap < 6 * size)
        if not near.any():
            break
        far = np.flatnonzero(near & (gap >= 3 * size))
        pairs.append((positions[far], positions[far + lag]))
        lag += 1
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate([empty, *side]) for side in (zip(*pairs) if pairs else ((), ())))


def _numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` items of each owner: the owner of each item and its number from 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _meeting_regions(names: list[np.ndarray], size: int, runs: _Runs) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions proposed by neighbouring regions that have the same small period and meet or overlap."""
    start, end, period = runs.regions(size // 3, 3 * size)
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    meet = np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= end[:-1]))
    later, stop, small = start[meet + 1], end[meet], period[meet]
    # Where the first words of the later region occur in the earlier one: once in each period, if at all.
    owner, step = _numbered(small)
    place = stop[owner] - small[owner] - step
    alike = _extend(names, place, later[owner]) >= small[owner]
    later, small, shift = later[owner][alike], small[owner][alike], (later[owner] - place)[alike]
    least = shift + np.maximum(0, -(-(3 * size - shift) // small)) * small
    owner, step = _numbered(np.maximum(0, -(-(6 * size - least) // small)))
    return later[owner], later[owner] + least[owner] + step * small[owner]


def find_runs(documents: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of several documents, each an array of word numbers from 0.

    Returns arrays ``document, start, length, period``, sorted.  Words are compared through
    64-bit hashes of their sequences.  Needs about ``8 * log2(n)`` bytes for each word
    of a document with ``n`` words.
    """
    lengths = np.array([len(d) for d in documents], np.int64)
    # Longest first: what a scale needs is then a prefix of every array.
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths[order] + 1)
    words = np.full(ends[-1] if len(ends) else 0, -1, np.int64)
    # A word of its own after each document: no run reaches over it.
    words[ends - 1] = -1 - np.arange(len(ends))
    for document, end in zip(order, ends):
        words[end - 1 - lengths[document] : end - 1] = documents[document]
    runs = _Runs()
    _add_short_periods(runs, words)

    def upto(length: int) -> int:
        count = int(np.searchsorted(-lengths[order], -length, "right"))
        return int(ends[count - 1]) if count else 0

    names = [_mix(words.view(np.uint64) * _M1 + _M2)]
    while 1 << len(names) <= 8 or upto(3 << (len(names) - 1)):
        half = 1 << (len(names) - 1)
        name = names[-1][: upto(2 * half)]
        if len(name) <= half:
            break
        names.append(_mix(name[:-half] * _M1 + name[half:]))
    for level in range(2, len(names) - 1):
        size = 1 << level
        if not upto(6 * size):
            break
        positions = _selected(names[level][: upto(6 * size)], size, runs)
        positions = positions[positions < len(names[level + 1])]
        near = _equal_surroundings(positions, names[level + 1][positions], size)
        meeting = _meeting_regions(names, size, runs)
        runs.add_proposals(names, *(np.concatenate(side) for side in zip(near, meeting)))
    owner = np.searchsorted(ends, runs.start, "right")
    start = runs.start - (ends - lengths[order] - 1)[owner]
    found = np.lexsort((runs.period, start, order[owner]))
    return order[owner][found], start[found], (runs.end - runs.start)[found], runs.period[found]


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut a column of texts into ranges of rows with about ``BLOCK_CHARS`` characters."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text.as_buffer()) if text.is_valid else 0
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            yield first, i + 1
            first, size = i + 1, 0


def _search(keep: list[str], least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in _blocks(batch.column("text")):
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in keep), *_described(rows.column("text").to_pylist(), least)],
                    names=[*keep, "n_words", "runs", "collapsed"],
                )

    return run


def _described(texts: list[str | None], least: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word count, list of runs and collapsed text of each document."""
    numbers = WordNumbers()
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
    document, start, length, period = (c for c in find_runs(coded))
    long = length >= least
    document, start, length, period = document[long], start[long], length[long], period[long]
    offsets = np.searchsorted(document, np.arange(len(texts) + 1))
    collapsed = []
    for i, words in enumerate(split):
        mine = slice(offsets[i], offsets[i + 1])
        if offsets[i] < offsets[i + 1]:
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, start[mine] + period[mine], 1)
            np.add.at(steps, start[mine] + length[mine], -1)
            words = compress(words, np.cumsum(steps[:-1]) == 0)
        collapsed.append(b" ".join(words))
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], fields=list(RUN))
    counts = pa.array([len(words) for words in split], pa.int64())
    return counts, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, keep: Sequence[str] = ("doc_id",), least: int = 12) -> DataFrame:
    """Find every run of at least ``least`` words in each document's whole text.

    Words are parted by ASCII white space and compared exactly.  Returns the ``keep``
    columns, ``n_words``, ``runs`` (``start`` from 0, ``length`` and ``period`` in words, sorted by
    start, then period) and ``collapsed``: the words joined by single blanks,
    without those that a run has after its first period.  A null or blank text
    has no words and no runs.  Repeated rows are searched one by one.  ``keep`` must not
    name ``text`` or a result column.
    """
    rows = docs.select(*keep, "text")
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "text")
    result = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(_search(list(keep), least), kept + result)
