"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over the characters of its
words.  The n-grams of all languages share one sorted hash array per order, with
a column of log-probabilities for each language, so one binary search scores
an n-gram in every language.  A text gets the language with the lowest
cross-entropy per character; texts that even the best language predicts worse
than anything it was calibrated on are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellnest.llm.common import documents

ORDER = 4
# Training texts per language: the model's size and the rows sent to the driver stay bounded.
SAMPLE_TEXTS = 400
# Every fifth of them is not learned from but calibrates scores and rejection.
CALIBRATE_EVERY = 5
# A text is rejected if its cross-entropy exceeds this quantile of those seen in calibration by this factor,
# and by a further allowance (nats times the root of the length) for the chance in short texts.  A quantile
# and not the worst one: a single mislabelled text would let every other language pass.
REJECT_QUANTILE = 0.95
REJECT_MARGIN = 1.6
SHORT_ALLOWANCE = 6.0
UNKNOWN = "und"
# Longer texts are scored in pieces of this many characters.
PIECE = 1 << 20
BLANK = 32
INDEX_BITS = 17
_BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or a blank if it isn't a letter."""
    table = np.full(0x110000, BLANK, np.uint32)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            low = letter.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def letters_of(text: str, table: np.ndarray) -> np.ndarray:
    """The text's words as code points: lower-case letters, one blank before, between and after words."""
    codes = table[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    letter = codes != BLANK
    # Of other characters, only one right after a letter stays, as the blank that ends the word.
    ends = np.concatenate(([False], letter[:-1])) if len(letter) else letter
    return np.concatenate(([BLANK], codes[letter | ends], [BLANK] if len(letter) and letter[-1] else [])).astype(np.uint64)


def _since_blank(codes: np.ndarray) -> np.ndarray:
    """Distance of each position to the last blank before it; 0 at the start."""
    at = np.arange(len(codes))
    last = np.maximum.accumulate(np.where(codes == BLANK, at, 0))
    return np.concatenate(([0], at[1:] - last[:-1]))


def _grams(codes: np.ndarray, since: np.ndarray, order: int) -> list[np.ndarray]:
    """For k = 1..order, the hash of the k characters ending at each position.

    Characters of earlier words are left out: an n-gram reaches back to the
    blank before its word at most.
    """
    hashes = [(codes + np.uint64(1)) * _BASE]
    for k in range(1, order):
        longer = hashes[-1].copy()
        longer[k:] += np.where(since[k:] >= k, hashes[0][:-k] * _BASE ** np.uint64(k), np.uint64(0))
        hashes.append(longer)
    return hashes


class HashTable:
    """Sorted hashes with one row of values each, one column per language."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values = keys, values
        # Where the hashes with the same leading bits start, and how many there are at most.
        leading = np.arange(1 << INDEX_BITS, dtype=np.uint64) << np.uint64(64 - INDEX_BITS)
        self.starts = np.minimum(np.searchsorted(keys, leading), max(len(keys) - 1, 0))
        self.steps = int(np.bincount((keys >> np.uint64(64 - INDEX_BITS)).astype(np.int64), minlength=1).max()) if len(keys) else 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each hash and whether it is in the table."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = self.starts[hashes >> np.uint64(64 - INDEX_BITS)]
        for _ in range(self.steps):
            behind = self.keys[at] < hashes
            if not behind.any():
                break
            at = np.minimum(at + behind, len(self.keys) - 1)
        return at, self.keys[at] == hashes


@dataclass
class Model:
    """Log-probabilities of n-grams and back-off weights of contexts, by length, for all languages."""

    languages: list[str]
    log_prob: list[HashTable]
    log_backoff: list[HashTable]
    unseen: float
    limit: np.ndarray
    letters: np.ndarray
    temperature: float = 1.0

    def log_likelihood(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of the letters and closing blanks of ``codes`` in each language."""
        grams = [g[1:] for g in _grams(codes, _since_blank(codes), len(self.log_prob))]
        total = np.zeros(len(self.languages))
        for k in range(len(grams) - 1, -1, -1):
            row, hit = self.log_prob[k].find(grams[k])
            total += self.log_prob[k].values[row[hit]].sum(axis=0)
            # What no language has seen at this length is looked up without its first character.
            grams = [g[~hit] for g in grams[: k + 1]]
            if k and len(grams[k]):
                row, known = self.log_backoff[k].find(grams[k] - grams[0])
                total += self.log_backoff[k].values[row[known]].sum(axis=0)
        return total + self.unseen * len(grams[0])

    def entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy per character in each language, and the number of characters; 0 without letters."""
        total, characters = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), PIECE):
            codes = letters_of(text[start : start + PIECE], self.letters)
            if len(codes) > 1:
                total += self.log_likelihood(codes)
                characters += len(codes) - 1
        return -total / max(characters, 1), characters

    def rejects(self, entropies: np.ndarray, characters: int) -> bool:
        best = int(np.argmin(entropies))
        return bool(entropies[best] > self.limit[best] + SHORT_ALLOWANCE / math.sqrt(characters))


@dataclass
class Counts:
    """One language's n-grams of one length with the hashes of their contexts and suffixes."""

    keys: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    log_prob: np.ndarray
    heads: np.ndarray
    log_backoff: np.ndarray


def _kneser_ney(texts: list[str], order: int) -> tuple[list[Counts], float]:
    """Interpolated probabilities of the seen n-grams by length, and of a character never seen.

    The longest n-grams are discounted from their counts, shorter ones from the
    number of different characters that precede them; those at a word's start
    have no predecessor and keep their counts.
    """
    codes = letters_of("\n".join(texts), letter_table())
    since = _since_blank(codes)
    grams = [g[1:] for g in _grams(codes, since, order)]
    since = since[1:]
    found: list[Counts] = []
    unseen = 0.0
    for k in range(order):
        keys, first, counts = np.unique(grams[k], return_index=True, return_counts=True)
        if k + 1 < order:
            longer = np.flatnonzero(since > k)
            _, one = np.unique(grams[k + 1][longer], return_index=True)
            suffix, kinds = np.unique(grams[k][longer[one]], return_counts=True)
            preceded = since[first] > k
            counts[preceded] = kinds[np.searchsorted(suffix, keys[preceded])]
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        context = grams[k][first] - grams[0][first]
        heads, where = np.unique(context, return_inverse=True)
        mass = np.bincount(where, weights=counts)
        weight = discount * np.bincount(where) / mass
        if k:
            suffix = grams[k - 1][first]
            shorter = np.exp(found[-1].log_prob[np.searchsorted(found[-1].keys, suffix)])
        else:
            # Below single characters: all seen ones and one more are equally likely.
            suffix, shorter = keys, 1 / (len(keys) + 1)
            unseen = math.log(weight[0] * shorter)
        values = (counts - discount) / mass[where] + weight[where] * shorter
        found.append(Counts(keys, context, suffix, np.log(values), heads, np.log(weight)))
    return found, unseen


def fit(samples: dict[str, list[str]], order: int = ORDER) -> Model:
    """Fit one model per language on its texts."""
    languages, learned, held = [], [], []
    for language in sorted(samples):
        texts = [t for t in samples[language] if len(letters_of(t, letter_table())) > 1]
        if not texts:
            continue
        held.append(texts[::CALIBRATE_EVERY])
        languages.append(language)
        learned.append(_kneser_ney([t for i, t in enumerate(texts) if i % CALIBRATE_EVERY] or texts, order))
    if not languages:
        return Model([], [], [], 0.0, np.zeros(0), letter_table())
    unseen = min(lowest for _, lowest in learned)
    model = Model(languages, [], [], unseen, np.full(len(languages), np.inf), letter_table())
    for k in range(order):
        own = [counts[k] for counts, _ in learned]
        heads = np.unique(np.concatenate([c.heads for c in own]))
        log_backoff = np.zeros((len(heads), len(languages)))
        keys = np.unique(np.concatenate([c.keys for c in own]))
        log_prob = np.full((len(keys), len(languages)), unseen)
        for i, c in enumerate(own):
            log_backoff[np.searchsorted(heads, c.heads), i] = c.log_backoff
        if k:
            # An n-gram that only other languages have seen backs off to its suffix, as any unseen one does.
            shorter = model.log_prob[-1]
            for c in own:
                suffix = np.searchsorted(shorter.keys, c.suffix)
                log_prob[np.searchsorted(keys, c.keys)] = log_backoff[np.searchsorted(heads, c.context)] + shorter.values[suffix]
        for i, c in enumerate(own):
            log_prob[np.searchsorted(keys, c.keys), i] = c.log_prob
        model.log_prob.append(HashTable(keys, log_prob))
        model.log_backoff.append(HashTable(heads, log_backoff))
    _calibrate(model, held)
    return model


def _calibrate(model: Model, held: list[list[str]]) -> None:
    """Set each language's entropy limit and the temperature of the scores on held-back texts."""
    measured = []
    for own, texts in enumerate(held):
        rows = [model.entropies(text) for text in texts]
        high = float(np.quantile([h[own] - SHORT_ALLOWANCE / math.sqrt(n) / 2 for h, n in rows], REJECT_QUANTILE))
        typical = float(np.median([h[own] for h, _ in rows]))
        model.limit[own] = REJECT_MARGIN * max(high, typical)
        measured += [(h, n, own) for h, n in rows]

    def loss(temperature: float) -> float:
        return -sum(math.log(max(_confidence(h, n, temperature)[own], 1e-9)) for h, n, own in measured)

    model.temperature = min((1.0, 2.0, 4.0, 8.0, 16.0), key=loss)


def _confidence(entropies: np.ndarray, characters: int, temperature: float) -> np.ndarray:
    """Probability of each language; neighbouring characters aren't independent, hence the temperature."""
    logits = (entropies.min() - entropies) * characters / temperature
    odds = np.exp(np.maximum(logits, -700))
    return odds / odds.sum()


def _identify(model: Model, rest: list[str]):
    """Arrow mapper: ``text`` and the columns of ``rest`` in; the latter and the prediction out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predicted, score, rejected = [], [], []
            for value in batch.column("text"):
                entropies, characters = model.entropies(value.as_py() or "") if model.languages else (None, 0)
                if not characters:
                    predicted.append(UNKNOWN), score.append(0.0), rejected.append(True)
                    continue
                best = int(np.argmin(entropies))
                predicted.append(model.languages[best])
                score.append(float(_confidence(entropies, characters, model.temperature)[best]))
                rejected.append(model.rejects(entropies, characters))
            columns = [batch.column(c) for c in rest]
            columns += [pa.array(predicted, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "_lang_pred", "_score", "_rejected"])

    return run


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, order: int = ORDER) -> Model:
    """Learn from ``text`` and ``lang`` of ``labelled``: ``sample_texts`` texts of each language, whole.

    The sample is fixed by the texts' hashes.  First only hashes are ranked;
    the chosen ones, a bounded number, then pick their texts.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("_hash"))
    ranks = rows.select("lang", "_hash").distinct().withColumn("_rank", F.row_number().over(W.partitionBy("lang").orderBy("_hash")))
    chosen = ranks.where(F.col("_rank") <= sample_texts).drop("_rank")
    texts = rows.join(F.broadcast(chosen), ["lang", "_hash"]).groupBy("lang", "_hash").agg(F.min("text").alias("text"))
    samples: dict[str, list[str]] = {}
    for row in texts.orderBy("lang", "_hash").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return fit(samples, order)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``_lang_pred``, ``_score`` and ``_rejected``.

    Only the text decides.  Texts that are null or have no letter get ``und``
    and are rejected, as are all texts if the model has learned no language.
    Of equally likely languages the first by name wins.
    """
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_identify(model, docs.columns), f"{fields}, _lang_pred string, _score double, _rejected boolean")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def without_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language can't be told; learns from the documents' own ``lang``."""
    model = train(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    return identify(docs, model).where(~F.col("_rejected")).select(*docs.columns)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, after learning from three quarters of them."""
    docs = documents(spark, sf_dir).select("doc_id", "text", "lang")
    held = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    model = train(docs.where(~held))
    predicted = identify(docs.select("doc_id", "text"), model)
    return predicted.select(
        "doc_id", held.alias("held_out"), F.col("_lang_pred").alias("lang_pred"), F.col("_score").alias("score"), F.col("_rejected").alias("rejected")
    )
