"""Cut long ordered lists into parts of limited size, though no task sees a whole list.

A part ends where the next entry no longer fits, so where it starts depends on all parts before
it.  The sorted entries of all lists are cut into stretches.  For a stretch, only the size of the part
that is still open at its beginning matters, and that decides merely which of its first
entries begins a new part.  So:

1. each stretch notes the outcome for each of these entries;
2. a list's few notes are followed from its first stretch to its last;
3. each stretch numbers its entries, now knowing how it begins.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellnest.session import run_folder


class _Stretch:
    """The sizes of consecutive entries, to be cut into parts of at most ``room``."""

    def __init__(self, sizes: np.ndarray, room: int) -> None:
        self.room, self.count = room, len(sizes)
        self.total = np.concatenate(([0], np.cumsum(sizes)))

    def first_start(self, opened: int) -> int:
        """The entry that begins the first new part if ``opened`` of the part before is filled already."""
        return max(0, int(np.searchsorted(self.total, self.room - opened, "right")) - 1)

    def starts(self, first: int) -> list[int]:
        """All entries that begin a part, from ``first`` on."""
        found = []
        while first < self.count:
            found.append(first)
            end = int(np.searchsorted(self.total, self.total[first] + self.room, "right")) - 1
            first = max(first + 1, end)
        return found


def _by_place(entries: pa.Table) -> tuple[pa.Table, np.ndarray]:
    entries = entries.sort_by("_place")
    return entries, entries["_size"].to_numpy()


def _outcomes(entries: pa.Table) -> pa.Table:
    """For each entry that may begin the first new part: parts begun here, and how full the last one is."""
    entries, sizes = _by_place(entries)
    stretch = _Stretch(sizes, entries["_room"][0].as_py())
    rows = {"reach": [], "parts": [], "filled": []}
    for first in range(stretch.first_start(0) + 1):
        starts = stretch.starts(first)
        rows["reach"].append(int(stretch.total[first]))
        rows["parts"].append(len(starts))
        rows["filled"].append(int(stretch.total[-1] - stretch.total[starts[-1]]) if starts else -1)
    keys = {c: entries[c].slice(0, 1) for c in ("_list", "_room", "_stretch")}
    return pa.table(keys | {c: pa.array([v], pa.list_(pa.int64())) for c, v in rows.items()})


def _follow(notes: pa.Table) -> pa.Table:
    """How each stretch of a list begins: the parts begun before it and how full the last of these is."""
    notes = notes.sort_by("_stretch")
    room = notes["_room"][0].as_py()
    # A full part before the first entry makes it begin a part.
    opened, begun, rows = room + 1, 0, []
    for note in notes.select(["reach", "parts", "filled"]).to_pylist():
        rows.append((opened, begun))
        first = max(0, int(np.searchsorted(note["reach"], room - opened, "right")) - 1)
        opened = note["filled"][first] if note["parts"][first] else opened + note["reach"][first]
        begun += note["parts"][first]
    openings = {"_opened": pa.array([r[0] for r in rows], pa.int64()), "_begun": pa.array([r[1] for r in rows], pa.int64())}
    return pa.table({c: notes[c] for c in ("_list", "_room", "_stretch")} | openings | {"_parts": pa.array([begun] * len(rows), pa.int64())})


def _numbered(entries: pa.Table, opening: pa.Table) -> pa.Table:
    entries, sizes = _by_place(entries)
    stretch = _Stretch(sizes, entries["_room"][0].as_py())
    begins = np.zeros(len(sizes), np.int64)
    begins[stretch.starts(stretch.first_start(opening["_opened"][0].as_py()))] = 1
    number = np.cumsum(begins) + opening["_begun"][0].as_py()
    count = [opening["_parts"][0].as_py()] * len(sizes)
    columns = {c: entries[c] for c in ("_list", "_room", "_place", "_text")}
    return pa.table(columns | {"part_no": pa.array(number, pa.int64()), "part_count": pa.array(count, pa.int64())})


def cut_lists(entries: DataFrame, by: str, room: str, order: Sequence[str], text: str, stretches: int | None = None) -> DataFrame:
    """Number the entries of each list with the part they fall into, then join each part's texts with commas.

    ``entries`` has the list's key ``by``, the most UTF-8 bytes of a part's joined texts ``room`` (part of the
    list's identity), the columns to ``order`` entries by, and their ``text``.  Every part holds as
    many entries as fit, at least one.  Returns ``by, room, part_no`` (from 1), ``part_count`` and ``texts``.

    Entries are sorted by ranges, so a list with most of them is spread over all tasks; the parts
    themselves are small.  ``stretches`` sets the number of ranges.
    """
    spark = entries.sparkSession
    folder = run_folder(spark, "sorted-entries")
    # One more byte each: the comma before the next entry, which the last one of a part lacks.
    sized = entries.select(
        F.col(by).alias("_list"), (F.col(room) + 1).cast("long").alias("_room"), F.struct(*order).alias("_order"), F.col(text).alias("_text"),
        (F.octet_length(text) + 1).cast("long").alias("_size"),
    )
    keys = ["_list", "_room", "_order"]
    ranged = sized.repartitionByRange(stretches, *keys) if stretches else sized.repartitionByRange(*keys)
    place = F.monotonically_increasing_id()
    ranged.sortWithinPartitions(*keys).drop("_order").withColumns({"_place": place, "_stretch": F.spark_partition_id()}).write.parquet(folder)
    stored = spark.read.parquet(folder)
    lists, stretch = ["_list", "_room"], ["_list", "_room", "_stretch"]
    ident = f"_list {stored.schema['_list'].dataType.simpleString()}, _room long"
    notes = stored.groupBy(*stretch).applyInArrow(_outcomes, f"{ident}, _stretch int, reach array<long>, parts array<long>, filled array<long>")
    openings = notes.groupBy(*lists).applyInArrow(_follow, f"{ident}, _stretch int, _opened long, _begun long, _parts long")
    numbered = stored.groupBy(*stretch).cogroup(openings.groupBy(*stretch)).applyInArrow(
        _numbered, f"{ident}, _place long, _text string, part_no long, part_count long"
    )
    texts = F.sort_array(F.collect_list(F.struct("_place", "_text")))["_text"]
    parts = numbered.groupBy(*lists, "part_no", "part_count").agg(F.array_join(texts, ",").alias("texts"))
    return parts.select(F.col("_list").alias(by), (F.col("_room") - 1).alias(room), F.col("part_no").cast("int"), F.col("part_count").cast("int"), "texts")
