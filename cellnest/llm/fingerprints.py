"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of passages.

A text's paragraphs, long ones sentence by sentence, are hashed into a small
table of cells.  Subtracting two versions' tables cancels what they share; peeling
the rest recovers the digests of the passages that differ, on either side.  If a
table is too small for the difference, both texts are entered into larger
ones until it peels.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

# A passage ends with its paragraph, its sentence, or after this many characters.  Each character
# of a text lies in one passage.
PASSAGE = re.compile(r"[^\n.!?]{1,240}[.!?\n]*|[.!?\n]+")
HASHES = 3
# A fingerprint's size doesn't follow its text's: larger differences are found in larger tables, made when needed.
LEAST_CELLS, MOST_CELLS = 8, 64
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M1
    return x ^ (x >> np.uint64(31))


def passage_digests(text: str) -> np.ndarray:
    """One 64-bit digest for each passage; the second and later copies of one get digests of their own."""
    counts = Counter(PASSAGE.findall(text))
    times = np.fromiter(counts.values(), np.int64, len(counts))
    digests = np.repeat(np.fromiter(map(xxhash.xxh3_64_intdigest, counts), np.uint64, len(counts)), times)
    copy = np.arange(len(digests)) - np.repeat(np.cumsum(times) - times, times)
    # Digests must differ: two equal ones in a table could never be told apart.
    return np.unique(_mix(digests + copy.astype(np.uint64) * _M1))


def cells_for(passages: int) -> int:
    """Cells of a text's own fingerprint: a power of two, in a short text enough for half of its passages to differ."""
    return min(MOST_CELLS, max(LEAST_CELLS, 1 << (passages + passages // 2).bit_length()))


class Tables:
    """The lookup tables of many texts side by side: signed counts, digests and their checks."""

    def __init__(self, cells: np.ndarray) -> None:
        self.cells = cells.astype(np.int64)
        self.start = np.concatenate(([0], np.cumsum(self.cells)))
        self.count = np.zeros(self.start[-1], np.int64)
        self.digest = np.zeros(self.start[-1], np.uint64)
        self.check = np.zeros(self.start[-1], np.uint64)

    def places(self, table: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """The cells of each digest in its table, one row for each hash.

        A table's cells are dealt to the hashes in turn, so a digest's cells differ.
        """
        rows = []
        for i in range(HASHES):
            size = (self.cells[table] - i + HASHES - 1) // HASHES
            slot = (_mix(digests + np.uint64(i + 1)) % size.astype(np.uint64)).astype(np.int64)
            rows.append(self.start[table] + slot * HASHES + i)
        return np.stack(rows)

    def add(self, table: np.ndarray, digests: np.ndarray, sign: np.ndarray | int) -> None:
        """Enter digests, or take them out where ``sign`` is negative."""
        at = self.places(table, digests)
        check = _mix(digests ^ _M2)
        for row in at:
            np.add.at(self.count, row, sign)
            np.bitwise_xor.at(self.digest, row, digests)
            np.bitwise_xor.at(self.check, row, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover what the tables hold: ``(table, digest, sign)`` of each digest, and which tables came out empty."""
        owner = np.repeat(np.arange(len(self.cells)), self.cells)
        tables, digests, signs = [], [], []
        look = np.arange(len(self.count))
        while len(look):
            pure = look[(np.abs(self.count[look]) == 1) & (self.check[look] == _mix(self.digest[look] ^ _M2))]
            # A digest alone in several of its cells is taken out once.
            found = np.stack((owner[pure].astype(np.uint64), self.digest[pure]), axis=1)
            _, once = np.unique(found, axis=0, return_index=True)
            pure = pure[once]
            table, digest, sign = owner[pure], self.digest[pure].copy(), self.count[pure].copy()
            if not len(pure):
                break
            tables.append(table), digests.append(digest), signs.append(sign)
            look = np.unique(self.places(table, digest))
            self.add(table, digest, -sign)
        left = (self.count != 0) | (self.digest != 0)
        empty = np.bincount(owner[left], minlength=len(self.cells)) == 0
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return join(tables, np.int64), join(digests, np.uint64), join(signs, np.int64), empty

    def text(self, i: int, passages: int) -> str:
        """One table as text: the number of passages, then the cells."""
        part = slice(self.start[i], self.start[i + 1])
        count = self.count[part].astype("<i4").tobytes()
        cells = count + self.digest[part].astype("<u8").tobytes() + self.check[part].astype("<u4").tobytes()
        return f"{passages}:{base64.b64encode(cells).decode()}"


def fingerprint_texts(digests: Sequence[np.ndarray]) -> list[str]:
    """The fingerprint of each text, which depends on nothing but its passages."""
    tables = Tables(np.array([cells_for(len(d)) for d in digests], np.int64))
    if len(digests):
        tables.add(np.repeat(np.arange(len(digests)), [len(d) for d in digests]), np.concatenate(digests), 1)
    return [tables.text(i, len(d)) for i, d in enumerate(digests)]


def differences(old: Sequence[np.ndarray], new: Sequence[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of texts, the passage digests that only the old and only the new one has.

    The tables start at the size of the larger fingerprint and grow fourfold for those
    pairs whose difference doesn't peel.
    """
    out: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.uint64),) * 2] * len(old)
    todo = np.arange(len(old))
    cells = np.array([max(cells_for(len(a)), cells_for(len(b))) for a, b in zip(old, new, strict=True)], np.int64)
    while len(todo):
        tables = Tables(cells[todo])
        for texts, sign in ((old, 1), (new, -1)):
            mine = [texts[i] for i in todo]
            tables.add(np.repeat(np.arange(len(todo)), [len(d) for d in mine]), np.concatenate(mine), sign)
        table, digest, sign, empty = tables.peel()
        order = np.argsort(table, kind="stable")
        table, digest, sign = table[order], digest[order], sign[order]
        edge = np.searchsorted(table, np.arange(len(todo) + 1))
        for at in np.flatnonzero(empty):
            part = slice(edge[at], edge[at + 1])
            out[todo[at]] = (digest[part][sign[part] > 0], digest[part][sign[part] < 0])
        todo = todo[~empty]
        cells[todo] *= 4
    return out


def likeness(old: int, new: int, gone: int, added: int) -> float:
    """Shared passages over all passages of both texts; 1 if neither has any."""
    shared = old - gone
    return shared / (shared + gone + added) if shared + gone + added else 1.0


def compare_versions(docs: DataFrame, text: str, others: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Fingerprint ``text`` and the text columns ``others``, and compare it with each of them.

    Returns the columns ``keep``; ``fingerprint`` and, for every other column
    ``x``, ``fingerprint_x``, ``near_x`` (from 0 to 1) and ``changed_x``, the number
    of passages found in one of the two texts only.  A null text counts as empty.
    Whole texts are compared in batches of
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows; lower it for long texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [passage_digests(t.as_py() or "") for t in batch.column(text)]
            columns = [*(batch.column(c) for c in keep), pa.array(fingerprint_texts(own), pa.string())]
            for other in others:
                theirs = [passage_digests(t.as_py() or "") for t in batch.column(other)]
                changed = [(len(gone), len(added)) for gone, added in differences(own, theirs)]
                near = [likeness(len(a), len(b), *c) for a, b, c in zip(own, theirs, changed, strict=True)]
                columns += [
                    pa.array(fingerprint_texts(theirs), pa.string()),
                    pa.array(near, pa.float64()),
                    pa.array([sum(c) for c in changed], pa.int64()),
                ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [*keep, "fingerprint", *(f"{kind}_{x}" for x in others for kind in ("fingerprint", "near", "changed"))]
    kinds = [docs.schema[c].dataType.simpleString() for c in keep] + ["string"] + ["string", "double", "long"] * len(others)
    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True))
    return docs.select(*dict.fromkeys([*keep, text, *others])).mapInArrow(run, schema)
