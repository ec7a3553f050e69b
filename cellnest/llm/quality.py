"""Quality scores by co-training: a text view and a metadata view teach each other.

Few documents have labels.  Two classifiers look at different sides of a
document, its wording and its outward features.  In each round both look at all
documents without a label and label those they are surest of, and each learns
from what the other was sure of.
Calibrated on labelled documents that neither has learned from, the two are
then combined to score every document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cellnest.llm.common import documents, stored

# A fit reads a sample of the rows that have a label by then: about LABELLED_ROWS whose
# label was given, chosen by hash, and from each round up to SURE_ROWS that got theirs from
# the other view, in which every source weighs the same.  Many more of these would outweigh
# the given labels.
LABELLED_ROWS = 3_000
SURE_ROWS = 300
ROUNDS = 4
# Each round labels this part of all unlabelled documents, the surest of either class.
TAKEN_PER_ROUND = 0.1
# Documents are ranked by margin in steps of 1 / MARGIN_STEPS; those on one step go together.
MARGIN_STEPS = 128
MARGINS = 64 * MARGIN_STEPS
TURNS = 128
# Sources beyond the largest ones count as large as the smallest of these.
WEIGHED_SOURCES = 10_000
TEXT_FEATURES = 1 << 14
# A text is read in pieces of this many characters.
PIECE = 1 << 20
CONTENT = re.compile(r"\w+|[^\w\s]+")


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and punctuation with the square roots of their frequencies, of length 1."""
    counts = np.zeros(0)
    for start in range(0, len(text), PIECE):
        tokens = CONTENT.findall(text[start : start + PIECE])
        slots = np.fromiter(map(xxhash.xxh32_intdigest, tokens), np.int64, len(tokens)) % TEXT_FEATURES
        found = np.bincount(slots, minlength=TEXT_FEATURES)
        counts = counts + found if len(counts) else found
    slots = np.flatnonzero(counts)
    values = np.sqrt(counts[slots] / counts[slots].sum()) if len(slots) else np.zeros(0)
    return slots, values


def metadata_features(text: str, source: str | None, lang: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Length, line and character statistics, repetition, and the hashed source and language."""
    n = max(len(text), 1)
    words = text.split()
    many = max(len(words), 1)
    lines = text.split("\n")
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    upper = sum(map(len, re.findall(r"[A-Z]+", text)))
    numbers = [
        1.0,
        math.log1p(n) / 10,
        n / many / 10,
        len(set(words)) / many,
        len(set(lines)) / len(lines),
        math.log1p(len(lines)) / 5,
        letters / n,
        upper / n,
        sum(text.count(c) for c in ".,;:") / many,
    ]
    # Each number also as a step of its range, so that a line isn't the only shape the model can take.
    steps = [len(numbers) + 16 * i + min(15, max(0, int(v * 16))) for i, v in enumerate(numbers[1:])]
    names = [len(numbers) + 16 * len(steps) + xxhash.xxh32_intdigest(f"{k}={v}") % 256 for k, v in (("source", source), ("lang", lang))]
    slots = np.array([*range(len(numbers)), *steps, *names])
    return slots, np.array(numbers + [0.5] * (len(steps) + len(names)))


METADATA_FEATURES = 9 + 16 * 8 + 256


@dataclass
class Linear:
    """Logistic regression on sparse rows, with a calibrated slope and offset."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, row: tuple[np.ndarray, np.ndarray]) -> float:
        return self.slope * float(self.weights[row[0]] @ row[1]) + self.offset


def fit_linear(rows: list, labels: np.ndarray, features: int, passes: int = 120, shrink: float = 1e-4) -> Linear:
    """Fit by accelerated gradient steps; both classes weigh the same."""
    size = np.array([len(r[0]) for r in rows])
    owner = np.repeat(np.arange(len(rows)), size)
    slots, values = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
    share = np.where(labels == 1, 0.5 / max((labels == 1).sum(), 1), 0.5 / max((labels == 0).sum(), 1))
    norm = np.bincount(owner, weights=values**2, minlength=len(rows)).max()
    weights = ahead = np.zeros(features)
    for i in range(passes):
        margin = np.bincount(owner, weights=values * ahead[slots], minlength=len(rows))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * share
        step = np.bincount(slots, weights=values * error[owner], minlength=features) + shrink * ahead
        new = ahead - 4 / max(norm, 1e-9) * step
        ahead = new + i / (i + 3) * (new - weights)
        weights = new
    return Linear(weights)


def _calibrate(model: Linear, rows: list, labels: np.ndarray) -> None:
    """Turn margins into log-odds: a logistic fit of the labels on the margins."""
    margins = np.array([model.margin(r) for r in rows])
    scale = max(float(np.abs(margins).max()), 1e-9)
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins / scale + offset, -30, 30)))
        spread = p * (1 - p) + 1e-6
        x = np.stack((margins / scale, np.ones(len(margins))))
        change = np.linalg.solve((x * spread) @ x.T + 1e-3 * np.eye(2), x @ (p - labels) + 1e-3 * np.array([slope, offset]))
        slope, offset = slope - change[0], offset - change[1]
        if np.abs(change).max() < 1e-6:
            break
    model.slope, model.offset = slope / scale, offset


def _packed(row: tuple[np.ndarray, np.ndarray]) -> bytes:
    return row[0].astype(np.uint16).tobytes() + row[1].astype(np.float32).tobytes()


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(data) // 6
    return np.frombuffer(data, np.uint16, n), np.frombuffer(data, np.float32, n, 2 * n)


def described(docs: DataFrame) -> DataFrame:
    """``doc_id, place, turn, words, outward``: both views of every document, and its place in samples.

    ``place`` is a hash from 0 to 1.  ``turn`` grows with the document's place
    among those of its source, in half powers of two: the rows up to some turn
    hold about as many documents of a small source as of a large one.
    """
    largest = docs.groupBy("source").count().orderBy(F.desc("count"), "source").limit(WEIGHED_SOURCES).collect()
    sizes = {r["source"]: r["count"] for r in largest}
    least = min(sizes.values(), default=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, turns, words, outward = [], [], [], []
            for key, text, source, lang in zip(*(batch.column(c) for c in ("doc_id", "text", "source", "lang")), strict=True):
                text, source = text.as_py() or "", source.as_py()
                place = (xxhash.xxh64_intdigest(text, xxhash.xxh32_intdigest(str(key.as_py()))) >> 11) / 2**53
                turn = math.floor(2 * math.log2(max(place, 2**-53) * sizes.get(source, least))) + TURNS // 2
                places.append(place)
                turns.append(min(max(turn, 0), TURNS - 1))
                words.append(_packed(text_features(text)))
                outward.append(_packed(metadata_features(text, source, lang.as_py())))
            columns = [pa.array(places, pa.float64()), pa.array(turns, pa.int32()), pa.array(words, pa.binary()), pa.array(outward, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "place", "turn", "words", "outward"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", "text", "source", "lang")
    return source.mapInArrow(run, f"doc_id {kind}, place double, turn int, words binary, outward binary")


def known_labels(labels: DataFrame) -> DataFrame:
    """One row ``doc_id, label`` for each document that has a label, stored; of several labels the smallest counts."""
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label"))
    return stored(known, "known-labels")


class _Sure:
    """Which unlabelled documents each view has labelled so far, told from the models and borders of every round.

    Nothing is kept for a document: its margins under the earlier models say
    whether an earlier round took it.
    """

    def __init__(self) -> None:
        self.weights: list[np.ndarray] = []
        self.low = np.zeros((2, 0), np.int64)
        self.high = np.zeros((2, 0), np.int64)

    def add_models(self, models: list[Linear]) -> None:
        new = [m.weights[:, None] for m in models]
        self.weights = [np.hstack(pair) for pair in zip(self.weights, new, strict=True)] if self.weights else new

    def add_borders(self, low: list[int], high: list[int]) -> None:
        self.low, self.high = np.column_stack((self.low, low)), np.column_stack((self.high, high))

    def steps(self, views: tuple[bytes, bytes], rounds: int) -> np.ndarray | None:
        """The steps of the newest margins, or nothing if one of the first ``rounds`` rounds took the document."""
        rows = map(_unpacked, views)
        margins = np.array([values @ w[slots] for (slots, values), w in zip(rows, self.weights, strict=True)])
        steps = np.clip(np.floor(margins * MARGIN_STEPS) + MARGINS // 2, 0, MARGINS - 1).astype(np.int64)
        before = steps[:, :rounds]
        if ((before <= self.low[:, :rounds]) | (before >= self.high[:, :rounds])).any():
            return None
        return steps[:, -1]


def _count_margins(rows: DataFrame, known: DataFrame, sure: _Sure, rounds: int) -> np.ndarray:
    """Count the documents without a label and not yet taken by view, step of their margin and turn.

    Only ids and steps are joined with the labels, never the documents' features.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, cells = [], []
            for i, (turn, *views) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("turn", "words", "outward")), strict=True)):
                steps = sure.steps(views, rounds)
                if steps is not None:
                    kept.append(i)
                    cells.append([(view * MARGINS + int(step)) * TURNS + turn for view, step in enumerate(steps)])
            columns = [batch.column("doc_id").take(pa.array(kept, pa.int64())), *(pa.array([c[i] for c in cells], pa.int32()) for i in range(2))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "by_words", "by_outward"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    free = rows.mapInArrow(run, f"doc_id {kind}, by_words int, by_outward int").join(known, "doc_id", "left_anti")
    cells = free.select(F.explode(F.array("by_words", "by_outward")).alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(2 * MARGINS * TURNS, np.int64)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return counts.reshape(2, MARGINS, TURNS)


def _surest(rows: DataFrame, known: DataFrame, sure: _Sure, last: np.ndarray) -> list:
    """``learner, label, row`` of the newly taken documents without a label up to turn ``last[teacher, label]``."""
    rounds = sure.low.shape[1] - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, turn, *views in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "turn", "words", "outward")), strict=True):
                steps = sure.steps(views, rounds) if turn <= last.max() else None
                for teacher, step in enumerate(() if steps is None else steps):
                    good = step >= sure.high[teacher, -1]
                    if (good or step <= sure.low[teacher, -1]) and turn <= last[teacher, int(good)]:
                        found.append((key, 1 - teacher, int(good), views[1 - teacher]))
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((id_kind, pa.int32(), pa.int32(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "learner", "label", "row"])

    id_kind = to_arrow_type(rows.schema["doc_id"].dataType)
    found = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, learner int, label int, row binary")
    return sorted(found.join(known, "doc_id", "left_anti").select("learner", "label", "row").collect())


def co_train(
    rows: DataFrame, labelled: DataFrame, labelled_rows: int = LABELLED_ROWS, sure_rows: int = SURE_ROWS, rounds: int = ROUNDS
) -> list[Linear]:
    """Fit a classifier for each view of the stored ``rows``, which come from ``described``, with labels from ``known_labels``.

    Every round ranks all documents without a label.  Every fourth labelled row
    only calibrates.  Without labels of both classes there is nothing to learn:
    the result is empty.
    """
    total, known_rows = rows.count(), rows.select("doc_id").join(labelled, "doc_id").count()
    chosen = rows.where(F.col("place") <= labelled_rows / max(known_rows, 1)).join(labelled, "doc_id")
    given = {r["doc_id"]: r for r in sorted(chosen.collect(), key=lambda r: (r["place"], r["words"]))}.values()
    labels = np.array([r["label"] for r in given])
    if len(labels) < 8 or len(np.unique(labels)) < 2:
        return []
    features = [TEXT_FEATURES, METADATA_FEATURES]
    views = [[_unpacked(r[view]) for r in given] for view in ("words", "outward")]
    learn = np.arange(len(labels)) % 4 != 0
    known = [[r for r, used in zip(view, learn, strict=True) if used] for view in views]
    truth = [labels[learn].astype(float) for _ in views]
    fit = lambda: [fit_linear(r, y, n) for r, y, n in zip(known, truth, features, strict=True)]
    models = fit()

    views_of = rows.select("doc_id", "turn", "words", "outward")
    take = int((total - known_rows) * TAKEN_PER_ROUND)
    positive = float(labels.mean())
    good = max(1, round(take * positive))
    bad = max(1, take - good)
    most = [max(1, round(sure_rows * share)) for share in (1 - positive, positive)]
    sure = _Sure()
    for done in range(rounds if take >= 2 else 0):
        sure.add_models(models)
        counts = _count_margins(views_of, labelled, sure, done)
        if counts[0].sum() < good + bad:
            break
        low, high, last = [], [], np.zeros((2, 2), np.int64)
        for view, by_step in enumerate(counts):
            sizes = by_step.sum(axis=1)
            bottom = int(np.searchsorted(np.cumsum(sizes), bad))
            top = MARGINS - 1 - int(np.searchsorted(np.cumsum(sizes[::-1]), good))
            if bottom >= top:
                # One step holds nearly all documents: the view tells only the others apart.
                bottom, top = bottom - 1, top + 1
            low.append(bottom)
            high.append(top)
            for label, taken in enumerate((by_step[: bottom + 1], by_step[top:])):
                last[view, label] = np.searchsorted(np.cumsum(taken.sum(axis=0)), most[label], side="right") - 1
        sure.add_borders(low, high)
        found = _surest(views_of, labelled, sure, last)
        for learner in range(2):
            mine = [r for r in found if r["learner"] == learner]
            known[learner] = known[learner] + [_unpacked(r["row"]) for r in mine]
            truth[learner] = np.concatenate((truth[learner], [float(r["label"]) for r in mine]))
        models = fit()
    for model, view in zip(models, views, strict=True):
        _calibrate(model, [r for r, used in zip(view, learn, strict=True) if not used], labels[~learn])
    return models


def train(docs: DataFrame, labels: DataFrame) -> list[Linear]:
    """Fit both views on ``docs``, some of which have a label in ``labels(doc_id, label)``."""
    return co_train(stored(described(docs), "described-documents"), known_labels(labels))


def score(docs: DataFrame, models: list[Linear]) -> DataFrame:
    """``doc_id, text_score, metadata_score, score``: chances from 0 to 1 that a document is good.

    Scores are null if nothing was learned.  A null text counts as empty.
    """
    return score_described(described(docs), models)


def score_described(rows: DataFrame, models: list[Linear]) -> DataFrame:
    """The result of ``score`` for documents that ``described`` has already read."""
    chance = lambda margin: 1 / (1 + math.exp(-max(-700.0, min(700.0, margin))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for views in zip(*(batch.column(c).to_pylist() for c in ("words", "outward")), strict=True):
                if not models:
                    scores.append((None, None, None))
                    continue
                a, b = (model.margin(_unpacked(view)) for model, view in zip(models, views, strict=True))
                scores.append((chance(a), chance(b), chance((a + b) / 2)))
            columns = [pa.array([s[i] for s in scores], pa.float64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "text_score", "metadata_score", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "words", "outward").mapInArrow(run, f"doc_id {kind}, text_score double, metadata_score double, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by the quality labels that some of them have; ``kept`` are those more likely good than not."""
    docs = documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rows = stored(described(docs), "described-documents")
    return score_described(rows, co_train(rows, known_labels(labels))).withColumn("kept", F.coalesce(F.col("score") >= 0.5, F.lit(True)))
