"""Substring deduplication: words of passages that an earlier document already has are removed.

A window is a run of consecutive words.  Documents are dealt to parts, and all steps
work on whole parts:

1. Every part makes a count-min sketch of its windows: only the cells that it hits are
   listed.  Merged by ranges of cells, the sketches give each cell's number of parts.
   A window's count is the smallest over the sketch's rows, never below its true count.
2. Windows estimated to occur in several parts, and no others, are grouped exactly to find
   the first document that has them.  A part sends each window once, so a passage in a
   third of all documents is one entry of each part.
3. Every part removes the words covered by windows that an earlier document has.

The sketch grows with the texts, so the share of windows wrongly estimated as repeated stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.llm.common import WordNumbers, documents

SKETCH_ROWS = 2
# Most text that makes a part, and most text whose windows meet in one task (a slice).
PART_BYTES, SLICE_BYTES = 1 << 25, 1 << 27
# In smaller corpora there are as many slices as parts, and this much text of a part belongs to a slice.
SECTION_BYTES = 20_000
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_SEEDS = np.arange(1, SKETCH_ROWS + 1, dtype=np.uint64) * _M1
_LAST = np.iinfo(np.int64).max


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M2
    return x ^ (x >> np.uint64(27))


def _pack(sorted_numbers: np.ndarray) -> bytes:
    """Rising 64-bit numbers as differences, byte by byte, so that compression finds the zeros."""
    return np.diff(sorted_numbers, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """Sorted and without repeats; much faster for numbers without order than ``np.unique``."""
    numbers = np.sort(numbers)
    return numbers[np.diff(numbers, prepend=~numbers[:1]) != 0]


@dataclass(frozen=True)
class _Sketch:
    """Cells ``row, slice, cell`` of a count-min sketch that is cut into slices."""

    slices: int
    width: int

    def cells(self, windows: np.ndarray, row: int) -> np.ndarray:
        """The cell of each window in a row of the sketch, numbered through all slices and rows."""
        part, cell = np.divmod(_mix(windows + _SEEDS[row]) % np.uint64(self.slices * self.width), np.uint64(self.width))
        return (part * np.uint64(SKETCH_ROWS) + np.uint64(row)) * np.uint64(self.width) + cell


class _Part:
    """The words and windows of a part's documents."""

    def __init__(self, documents: pa.Table, window: int) -> None:
        numbers = WordNumbers()
        self.split = [(text or "").encode("utf-8", "surrogatepass").split() for text in documents["text"].to_pylist()]
        self.lengths = np.array([len(words) for words in self.split], np.int64)
        coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in self.split]
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        words = words[np.concatenate(coded)] if coded else words
        count = max(0, len(words) - window + 1)
        hashes = np.zeros(count, np.uint64)
        for i in range(window):
            hashes = hashes * _M1 + words[i : i + count]
        ends = np.cumsum(self.lengths)
        owner = np.repeat(np.arange(len(ends)), self.lengths)[:count]
        self.place = np.flatnonzero(np.arange(count) + window <= ends[owner])
        self.windows = _mix(hashes[self.place])
        order = documents["_order"].to_numpy()
        self.order = order[owner[self.place]]

    def firsts(self) -> tuple[np.ndarray, np.ndarray]:
        """The part's different windows, sorted, and the first document that has each."""
        by_window = np.argsort(self.windows, kind="stable")
        windows, order = self.windows[by_window], self.order[by_window]
        starts = np.flatnonzero(np.concatenate(([True], windows[1:] != windows[:-1]))) if len(windows) else by_window
        return windows[starts], np.minimum.reduceat(order, starts) if len(starts) else order


def _sections(part: int, keys: np.ndarray, slices: np.ndarray, *values: np.ndarray) -> pa.Table:
    """Rows ``_slice, _part, keys, values``: what a part sends to each slice; ``keys`` rise within a slice."""
    starts = np.flatnonzero(np.concatenate(([True], slices[1:] != slices[:-1]))) if len(slices) else slices
    bounds = [*starts, len(slices)]
    cut = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
    return pa.table(
        {
            "_slice": pa.array(slices[starts].astype(np.int64), pa.int64()),
            "_part": pa.array([part] * len(cut), pa.int64()),
            "keys": pa.array([_pack(keys[c]) for c in cut], pa.binary()),
            "firsts": pa.array([values[0][c].tobytes() if values else b"" for c in cut], pa.binary()),
        }
    )


SECTION = "_slice long, _part long, keys binary, firsts binary"


def _sketch_part(window: int, sketch: _Sketch):
    def run(key: tuple, documents: pa.Table) -> pa.Table:
        windows = _distinct(_Part(documents, window).windows)
        cells = _distinct(np.concatenate([sketch.cells(windows, row) for row in range(SKETCH_ROWS)]))
        return _sections(key[0].as_py(), cells, cells // np.uint64(SKETCH_ROWS * sketch.width))

    return run


def _merge_sketches(sketch: _Sketch):
    """The cells of one slice that several parts hit, sent back to each of these parts."""

    def run(key: tuple, sections: pa.Table) -> pa.Table:
        first = np.uint64(key[0].as_py() * SKETCH_ROWS * sketch.width)
        counts = np.zeros(SKETCH_ROWS * sketch.width, np.uint8)
        for packed in sections["keys"]:
            cells = _unpack(packed.as_py()) - first
            counts[cells] = np.minimum(counts[cells], 1) + 1
        back = []
        for part, packed in zip(sections["_part"].to_pylist(), sections["keys"]):
            cells = _unpack(packed.as_py())
            cells = cells[counts[cells - first] > 1]
            if len(cells):
                back.append(_sections(part, cells, np.full(len(cells), key[0].as_py())))
        return pa.concat_tables(back) if back else sections.slice(0, 0)

    return run


def _joined(sections: pa.Table, column: str) -> np.ndarray:
    read = _unpack if column == "keys" else lambda packed: np.frombuffer(packed, np.int64)
    parts = [read(value.as_py()) for value in sections[column]]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64 if column == "keys" else np.int64)


def _repeated_windows(window: int, sketch: _Sketch):
    """The windows of a part whose estimated count is above one, with the first document that has each."""

    def run(key: tuple, documents: pa.Table, cells: pa.Table) -> pa.Table:
        windows, firsts = _Part(documents, window).firsts()
        often = np.sort(_joined(cells, "keys"))
        for row in range(SKETCH_ROWS):
            mine = sketch.cells(windows, row)
            at = np.searchsorted(often, mine)
            repeated = at < len(often)
            repeated[repeated] = often[at[repeated]] == mine[repeated]
            windows, firsts = windows[repeated], firsts[repeated]
        slices = windows % np.uint64(sketch.slices)
        order = np.argsort(slices, kind="stable")
        return _sections(key[0].as_py(), windows[order], slices[order], firsts[order])

    return run


def _first_documents(key: tuple, sections: pa.Table) -> pa.Table:
    """The first document of each window of a slice, sent to the parts that have only later ones."""
    windows, firsts = _joined(sections, "keys"), _joined(sections, "firsts")
    sizes = [len(packed.as_buffer()) // 8 for packed in sections["keys"]]
    different, number = np.unique(windows, return_inverse=True)
    least = np.full(len(different), _LAST)
    np.minimum.at(least, number, firsts)
    back, end = [], 0
    for part, size in zip(sections["_part"].to_pylist(), sizes):
        mine = slice(end, end := end + size)
        later = least[number[mine]] < firsts[mine]
        if later.any():
            back.append(_sections(part, windows[mine][later], np.full(later.sum(), key[0].as_py()), least[number[mine]][later]))
    return pa.concat_tables(back) if back else sections.slice(0, 0)


def _kept_words(window: int):
    def run(key: tuple, documents: pa.Table, earlier: pa.Table) -> pa.Table:
        part = _Part(documents, window)
        windows, firsts = part.firsts()
        found = np.searchsorted(windows, _joined(earlier, "keys"))
        firsts[found] = np.minimum(firsts[found], _joined(earlier, "firsts"))
        removed = part.place[part.order > firsts[np.searchsorted(windows, part.windows)]]
        steps = np.zeros(part.lengths.sum() + 1, np.int64)
        steps[removed] += 1
        np.add.at(steps, removed + window, -1)
        kept = np.cumsum(steps[:-1]) == 0
        texts, counts, end = [], [], 0
        for words in part.split:
            mine = kept[end : (end := end + len(words))]
            counts.append(len(words) - int(mine.sum()))
            texts.append(b" ".join([word for word, k in zip(words, mine.tolist()) if k] if counts[-1] else words))
        columns = {"_row": documents["_row"], "n_words": pa.array(part.lengths), "n_removed": pa.array(counts, pa.int64())}
        return pa.table(columns | {"kept": pa.array(texts, pa.binary()).cast(pa.string())})

    return run


def without_repeated_passages(
    docs: DataFrame, window: int = 13, keep: Sequence[str] = ("doc_id",), part_bytes: int = PART_BYTES, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Remove the words of every passage that a document with a smaller ``doc_id`` has too.

    A word goes if it is covered by ``window`` consecutive words that also start in a document
    with a smaller id; passages are judged on the texts as given, not on what is left
    of them.  Words are parted by ASCII white space and compared exactly (through 64-bit hashes
    of windows).  Returns the ``keep`` columns, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single blanks.  ``doc_id`` is a whole number; rows without one
    come last.  Rows with the same id keep what they share.  A null or blank text has no
    words.

    A task needs about 20 times ``part_bytes`` or 5 times ``slice_bytes`` of memory.  Every part sends
    something to every slice, so corpora above some terabytes want larger parts and slices.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    even = math.sqrt(size / SECTION_BYTES)
    parts = math.ceil(max(1, even, size / part_bytes))
    slices = math.ceil(max(1, even, size / slice_bytes))
    # A word and the blank after it have at least two bytes: at most half of a row's cells are hit, mostly a sixth.
    sketch = _Sketch(slices, math.ceil(size / slices) + 1)
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("_order")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("_part")
    texts = docs.select(F.struct(*keep).alias("_row"), "text", order, part)
    by_part = texts.groupBy("_part")
    sketches = by_part.applyInArrow(_sketch_part(window, sketch), SECTION)
    repeated = sketches.groupBy("_slice").applyInArrow(_merge_sketches(sketch), SECTION)
    windows = by_part.cogroup(repeated.groupBy("_part")).applyInArrow(_repeated_windows(window, sketch), SECTION)
    earlier = windows.groupBy("_slice").applyInArrow(_first_documents, SECTION)
    result = f"_row {texts.schema['_row'].dataType.simpleString()}, n_words long, n_removed long, kept string"
    kept = by_part.cogroup(earlier.groupBy("_part")).applyInArrow(_kept_words(window), result)
    return kept.select("_row.*", "n_words", "n_removed", "kept")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 13 words that an earlier document has; return counts and a digest of what is left."""
    kept = without_repeated_passages(documents(spark, sf_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
