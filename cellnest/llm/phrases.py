"""Phrase collocations: word sequences that occur together far more often than their parts do.

Counting needs every phrase of up to four words, most of which occur once.  So phrases are
never rows of their own while they are counted:

1. A task sorts the phrases of a shard of text and builds acyclic automata from them, one for
   each range of beginnings.  Arcs are words with their counts; equal states are one,
   which keeps the countless endings of rare phrases small.
2. The automata of a range are united: all are walked together, word by word, and the counts
   of equal arcs add up.  Beginnings below the least count aren't followed any further.
3. What is left are the frequent phrases.  The parts of a frequent phrase are frequent
   themselves, so their counts are looked up among these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellnest.llm.common import WordNumbers, documents, stored

LONGEST = 4
# Words of a shard: its automata are built together.
SHARD_WORDS = 1 << 20
# Most text whose phrases meet in one task; in smaller corpora ranges shrink along with the square root of the size.
RANGE_BYTES, SECTION_BYTES = 1 << 28, 800_000
_END = b"\n"
# Signs that end a piece of text become line ends, tabs become blanks.
_SIGNS = bytes.maketrans(b".,;:!?\n\v\f\r\t", _END * 10 + b" ")
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M2
    return x ^ (x >> np.uint64(27))


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _items(begin: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The owner and the place of every item, for owners with ``sizes`` items from ``begin`` on."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - begin, sizes)


def build_automaton(phrases: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The smallest automaton that counts all beginnings of sorted phrases.

    ``phrases`` has one column for each place; 0 stands after a phrase's last word.  Returns for
    each depth the number of arcs of every state, and the arcs' words, counts and target states.
    """
    levels, new = [], np.zeros(len(phrases[0]), bool)
    new[:1] = True
    for column in phrases:
        new[1:] |= column[1:] != column[:-1]
        start = np.flatnonzero(new)
        count = np.diff(start, append=len(column))
        real = column[start] > 0
        levels.append((start[real], column[start[real]], count[real]))
    # From the endings back: states with equal arcs are one.
    arrays, target = [], np.zeros(len(levels[-1][0]), np.int64)
    for depth in reversed(range(len(levels))):
        start, word, count = levels[depth]
        begin = np.searchsorted(start, levels[depth - 1][0]) if depth else np.zeros(1, np.int64)
        sizes = np.diff(begin, append=len(start))
        arcs = _mix(_mix(word.astype(np.uint64) * _M1 + count.astype(np.uint64)) * _M1 + target.astype(np.uint64))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(arcs, dtype=np.uint64)))
        state = total[begin + sizes] - total[begin]
        order = np.argsort(state, kind="stable")
        first = _starts(state[order])
        _, arc = _items(begin[order[first]], sizes[order[first]])
        arrays = [sizes[order[first]], word[arc], count[arc], target[arc], *arrays]
        target = np.zeros(len(order), np.int64)
        target[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
    return arrays


def unite_automata(automata: Sequence[Sequence[np.ndarray]], least: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """For each length, the phrases that all automata together count at least ``least`` times, and their counts."""
    prefix, state, words = np.zeros(len(automata), np.int64), np.arange(len(automata)), []
    for depth in range(0, len(automata[0]) if automata else 0, 4):
        sizes, word, count, target = (np.concatenate([a[depth + i] for a in automata]) for i in range(4))
        if depth + 4 < len(automata[0]):
            states = np.array([len(a[depth + 4]) for a in automata])
            target = target + np.repeat(np.cumsum(states) - states, [len(a[depth + 3]) for a in automata])
        owner, arc = _items((np.cumsum(sizes) - sizes)[state], sizes[state])
        order = np.lexsort((word[arc], prefix[owner]))
        owner, arc = owner[order], arc[order]
        first = _starts(prefix[owner], word[arc])
        counts = np.add.reduceat(count[arc], first) if len(first) else np.zeros(0, np.int64)
        frequent = counts >= least
        followed = np.repeat(frequent, np.diff(first, append=len(arc)))
        words = [w[prefix[owner[first[frequent]]]] for w in words] + [word[arc[first[frequent]]]]
        prefix = np.repeat(np.arange(frequent.sum()), np.diff(first, append=len(arc))[frequent])
        state = target[arc[followed]]
        yield words, counts[frequent]


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 byte by byte, so that compression finds the zeros."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)


class _Stored(Sequence):
    """A packed automaton whose arrays are unpacked one by one, as they are needed."""

    def __init__(self, alphabet: pa.Scalar, arrays: pa.Scalar) -> None:
        self.alphabet, self.arrays = np.frombuffer(alphabet.as_buffer(), np.int64), arrays.values

    def __len__(self) -> int:
        return len(self.arrays)

    def __getitem__(self, i: int) -> np.ndarray:
        numbers = _unpack(self.arrays[i].as_buffer())
        return self.alphabet[numbers] if i % 4 == 1 else numbers


SECTION = pa.schema(
    [
        ("_lang", pa.string()),
        ("_range", pa.int64()),
        ("alphabet", pa.binary()),
        ("automaton", pa.list_(pa.binary())),
        ("words", pa.list_(pa.binary())),
        ("counts", pa.binary()),
    ]
)


class _Shard:
    """Texts whose phrases are counted together, language by language."""

    def __init__(self, ranges: int) -> None:
        self.ranges, self.numbers, self.size = ranges, WordNumbers(), 0
        self.texts: dict[str, list[np.ndarray]] = {}
        self.end = np.array([self.numbers[_END]])

    def add(self, lang: str, text: str) -> None:
        data = text.encode("utf-8", "surrogatepass").lower().translate(_SIGNS).replace(_END, b" \n ")
        words = list(filter(None, data.split(b" ")))
        self.texts.setdefault(lang, []).extend((np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)), self.end))
        self.size += len(words) + 1

    def sections(self) -> Iterator[pa.RecordBatch]:
        names = pa.array(self.numbers, pa.binary())
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers), np.uint64, len(self.numbers))
        for lang, texts in self.texts.items():
            words = np.concatenate(texts)
            # One at a time, so that neither side holds all automata of a shard.
            for row in chain(self._word_counts(words, names, hashes), self._automata(words, hashes)):
                yield pa.RecordBatch.from_pylist([{"_lang": lang, **row}], schema=SECTION)

    def _word_counts(self, words: np.ndarray, names: pa.Array, hashes: np.ndarray) -> Iterator[dict]:
        counts = np.bincount(words, minlength=len(names))
        used = np.flatnonzero(counts[1:]) + 1
        part = (hashes[used] % np.uint64(self.ranges)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        used, part = used[order], part[order]
        for mine in np.split(np.arange(len(used)), _starts(part)[1:]) if len(used) else []:
            yield {"_range": int(part[mine[0]]), "words": names.take(pa.array(used[mine])), "counts": counts[used[mine]].tobytes()}

    def _automata(self, words: np.ndarray, hashes: np.ndarray) -> Iterator[dict]:
        padded = np.concatenate((words, np.zeros(LONGEST, np.int64))).astype(np.int32)
        columns = [padded[i : i + len(words)] for i in range(LONGEST)]
        for i in range(1, LONGEST):
            columns[i] = np.where(columns[i - 1] > 0, columns[i], 0)
        phrases = np.flatnonzero(columns[1])
        columns = [c[phrases] for c in columns]
        # Phrases with the same first two words meet in one range.
        part = (_mix(hashes[columns[0]] * _M1 + hashes[columns[1]]) % np.uint64(self.ranges)).astype(np.int64)
        first, last = (columns[i].astype(np.int64) << 32 | columns[i + 1] for i in (0, 2))
        order = np.lexsort((last, first, part))
        part, columns = part[order], [c[order] for c in columns]
        bounds = [*_starts(part), len(part)]
        for a, b in zip(bounds, bounds[1:]):
            arrays = build_automaton([c[a:b] for c in columns])
            used = np.zeros(len(hashes), bool)
            for word in arrays[1::4]:
                used[word] = True
            place = np.cumsum(used) - 1
            arrays[1::4] = [place[word] for word in arrays[1::4]]
            yield {"_range": int(part[a]), "alphabet": hashes[used].tobytes(), "automaton": [_pack(x) for x in arrays]}


def _shards(ranges: int, shard_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(ranges)
        for batch in batches:
            for lang, text in zip(batch.column("_lang"), batch.column("text")):
                shard.add(lang.as_py(), text.as_py() or "")
                if shard.size >= shard_words:
                    yield from shard.sections()
                    shard = _Shard(ranges)
        yield from shard.sections()

    return run


PHRASES = "lang string, words array<long>, word string, count long"


def _frequent(least: int):
    def run(key: tuple, sections: pa.Table) -> pa.Table:
        """Frequent phrases and words of a range, and under no word at all the number of all words."""
        automata = [_Stored(*s) for s in zip(sections["alphabet"], sections["automaton"]) if s[1].is_valid]
        words, names, counts = [], [], []
        for columns, count in unite_automata(automata, least):
            if len(columns) > 1:
                words += np.stack(columns, axis=1).tolist()
                counts += count.tolist()
        names += [None] * len(words)
        spelled = sections["words"].combine_chunks().flatten()
        numbers = np.concatenate([np.frombuffer(c.as_py() or b"", np.int64) for c in sections["counts"]])
        single = pa.table({"word": spelled, "count": numbers}).group_by("word").aggregate([("count", "sum")]).to_pydict()
        for word, count in zip(single["word"], single["count_sum"]):
            if count >= least:
                words.append([int(np.uint64(xxhash.xxh3_64_intdigest(word)).astype(np.int64))])
                names.append(word.decode("utf-8", "replace"))
                counts.append(count)
        words, names, counts = [*words, []], [*names, None], [*counts, int(numbers.sum())]
        lang = pa.array([key[0].as_py()] * len(words), pa.string())
        return pa.table({"lang": lang, "words": pa.array(words, pa.list_(pa.int64())), "word": pa.array(names, pa.string()), "count": pa.array(counts, pa.int64())})

    return run


def frequent_phrases(docs: DataFrame, least: int = 30) -> DataFrame:
    """Words and phrases of up to four words that occur at least ``least`` times in their language.

    Returns ``lang, words`` (a 64-bit hash of each), ``word`` (the text of single words) and ``count``.
    Rows without words hold shares of the language's number of words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = math.ceil(max(1, math.sqrt(size / SECTION_BYTES), size / RANGE_BYTES))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("_lang"), "text")
    schema = "_lang string, _range long, alphabet binary, automaton array<binary>, words array<binary>, counts binary"
    return texts.mapInArrow(_shards(ranges, SHARD_WORDS), schema).groupBy("_lang", "_range").applyInArrow(_frequent(least), PHRASES)


def _parts(words: Column, shortest: int) -> Column:
    """All shorter stretches of a phrase."""
    size = F.size(words)
    spans = F.flatten(
        F.transform(F.sequence(F.lit(1), size), lambda at: F.transform(F.sequence(F.lit(shortest), F.lit(LONGEST)), lambda n: F.struct(at.alias("at"), n.alias("n"))))
    )
    inside = F.filter(spans, lambda s: (s["n"] < size) & (s["at"] + s["n"] <= size + 1))
    return F.transform(inside, lambda s: F.slice(words, s["at"], s["n"]))


def collocations(docs: DataFrame, least: int = 30, top: int = 2_000, absorbed: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how much of their parts' occurrences they make up.

    Texts are compared without regard to the case of A-Z and cut into pieces at ``.,;:!?`` and
    line ends; blanks and tabs part words.  A phrase of two to four words that occurs ``a``
    times, in two parts that occur ``l`` and ``r`` times, scores ``2,000,000 * a / (l + r)``, rounded down;
    of its cuts the lowest-scoring one counts, then the one with the shorter first part.  Phrases are
    left out if a longer one with them inside has at least ``absorbed`` percent of their
    occurrences.  A null language is ``und``; null and empty texts have no words.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the language's number of words.
    """
    found = stored(frequent_phrases(docs, least), "frequent-phrases")
    phrases = found.where(F.size("words") > 1).select("lang", "words", F.col("count").alias("a"))
    totals = found.where(F.size("words") == 0).groupBy("lang").agg(F.sum("count").alias("n"))
    counts = found.where(F.size("words") > 0)
    left = counts.select("lang", F.col("words").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("words").alias("right"), F.col("count").alias("r"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, F.lit(LONGEST)))
    # Decimals hold the product of any two counts.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(_parts(F.col("words"), 2)).alias("words"), "a")
    longer = longer.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    whole = lowest.join(longer, ["lang", "words"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
    spelled = counts.where(F.size("words") == 1).select("lang", F.col("words")[0].alias("hash"), "word")
    placed = whole.select("lang", "words", "a", "cut", F.posexplode("words").alias("at", "hash")).join(spelled, ["lang", "hash"])
    texts = placed.groupBy("lang", "words", "a", "cut").agg(F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("text"))
    named = texts.select("lang", F.array_join("text", " ").alias("phrase"), "a", "cut.*")
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among all documents."""
    return collocations(documents(spark, sf_dir))
