"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, then cut into
equal blocks of words.  Slot ``i`` of the schedule takes the van der Corput
point of ``i``, which falls into one source's share of [0, 1); the k-th slot of
a source takes the k-th block, starting over after the last.  Any stretch of
the schedule therefore holds the sources close to their shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellnest.llm.common import WORD, before, documents, stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# A block holds this many words at most; small sources get blocks small enough for LEAST_BLOCKS of them.
BLOCK_WORDS = 1_000_000
LEAST_BLOCKS = 1_024
# Orders a source's documents: each bucket is sorted by one task.
BUCKETS = 512
POINT_BITS = 40


def word_count(text: Column) -> Column:
    """Number of words in the text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``(source, source_size, target, source_no)``.

    Sources in code-point order, null last, have the given weights in turn and
    share the words of all sources.  No target exceeds ``repeats`` times the
    source's size; what that leaves over goes to the others by weight.  That is
    a water level: target = min(limit, level * weight), and sources reach their
    limit in the order of limit / weight.  ``sizes`` has one row per source.
    """
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("source_no"), F.lit(len(weights))) + 1).cast("int"))
    numbered = sizes.withColumn(
        "source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    ).select("*", turn.alias("_w"), (F.col("source_size") * float(repeats)).alias("_limit"))
    filled = W.orderBy(F.col("_limit") / F.col("_w"), "source_no")
    everything = W.partitionBy()
    # Level if exactly the sources before this one are at their limit.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(filled.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))) / F.sum(
        "_w"
    ).over(filled.rowsBetween(0, W.unboundedFollowing))
    levels = numbered.withColumn("_level", level)
    # The first source that stays below its limit sets the level of all after it.
    open_level = F.min(F.when(F.col("_level") * F.col("_w") <= F.col("_limit"), F.struct(F.col("_limit") / F.col("_w"), "source_no", "_level"))).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("_limit"), open_level["_level"] * F.col("_w")), F.col("_limit")).alias("target"),
        "source_no",
    )


def schedule(sources: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix's order: ``(slot, source_no, block, pass)``.

    ``sources`` has one row per source with ``source_no``, ``blocks`` and
    ``slots``, the number of blocks to take (a fraction is fine).
    """
    shares = sources.where(F.col("slots") > 0)
    total = shares.agg(F.sum("slots")).first()[0]
    if not total:
        return sources.sparkSession.createDataFrame([], "slot long, source_no int, block long, pass long")
    upto = F.sum("slots").over(W.orderBy("source_no"))
    cells = 4_096
    edges = shares.select(
        F.col("source_no").alias("_no"), F.col("blocks").alias("_blocks"), ((upto - F.col("slots")) / total).alias("_low"), (upto / total).alias("_high")
    ).withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_low") * cells), F.floor(F.col("_high") * cells))))
    # The van der Corput point of a number: its binary digits mirrored at the point.
    mirrored = F.conv(F.reverse(F.lpad(F.bin("id"), POINT_BITS, "0")), 2, 10).cast("double")
    points = sources.sparkSession.range(round(total)).select(F.col("id").alias("slot"), (mirrored / 2.0**POINT_BITS).alias("_point"))
    placed = (
        points.withColumn("_cell", F.floor(F.col("_point") * cells))
        .join(edges, "_cell")
        .where((F.col("_point") >= F.col("_low")) & ((F.col("_point") < F.col("_high"))))
        .select("slot", F.col("_no").alias("source_no"), "_blocks", F.floor(F.col("slot") / 65_536).alias("_stretch"))
    )
    ranked = before(placed, ["source_no"], "_stretch", ["slot"], F.lit(1), "_rank")
    return ranked.select(
        "slot", "source_no", (F.col("_rank") % F.col("_blocks")).alias("block"), F.floor(F.col("_rank") / F.col("_blocks")).alias("pass")
    ).where(F.col("pass") < repeats)


def mixture(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` to the weights; returns ``(sized, mix)``.

    ``sized`` has one row per document: ``doc_id, size, source_size, target,
    source_no``.  ``mix`` is the ordered mix, one row per slot and document in
    it: ``slot, pass, doc_id, first_word, words``; a document across a border
    of blocks appears in both.  A null text has no words and is never taken;
    a null source is a source of its own.  The order depends only on the
    documents and ``seed``, so a repeated run gives the same mix.
    """
    words = stored(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", "text", F.lit(seed)).alias("_order"),
        ),
        "document-sizes",
    )
    targets = stored(source_targets(words.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats), "source-targets")
    sized = words.join(F.broadcast(targets), words["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_size", "target", "source_no", "_order"
    )
    # Blocks of one source are equally wide; only its last may be shorter.
    width = F.least(F.lit(block_words), F.greatest(F.floor(F.col("source_size") / LEAST_BLOCKS), F.lit(1))).cast("long")
    sources = (
        targets.withColumn("width", width)
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("width")))
        .withColumn("slots", F.col("target") / F.col("width"))
    )
    laid = before(
        sized.where(F.col("size") > 0).withColumn("_bucket", F.pmod(F.col("_order"), F.lit(BUCKETS))),
        ["source_no"],
        "_bucket",
        ["_order", "doc_id"],
        F.col("size"),
        "_start",
    ).join(F.broadcast(sources.select("source_no", "width")), "source_no")
    end = F.col("_start") + F.col("size")
    of_word = lambda at: F.floor(at / F.col("width"))
    pieces = laid.withColumn("block", F.explode(F.sequence(of_word(F.col("_start")), of_word(end - 1))))
    first = F.greatest(F.col("block") * F.col("width"), F.col("_start"))
    last = F.least((F.col("block") + 1) * F.col("width"), end)
    pieces = pieces.select("source_no", "block", "doc_id", (first - F.col("_start")).alias("first_word"), (last - first).alias("words"))
    mix = schedule(sources, repeats).join(pieces, ["source_no", "block"])
    return sized.drop("_order"), mix.select("slot", "pass", "doc_id", "first_word", "words")


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per document, its size, its source's size and target, and the words the mix takes from it."""
    return _taken(docs, **options).drop("source_no")


def _taken(docs: DataFrame, **options) -> DataFrame:
    sized, mix = mixture(docs, **options)
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    joined = sized.alias("s").join(taken.alias("t"), F.col("s.doc_id").eqNullSafe(F.col("t.doc_id")), "left")
    return joined.select("s.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source_no")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` repeated or left out as the mix takes them, in whole documents.

    A document is repeated as often as the mix takes its words, rounded to a
    whole number; only documents on the border of a source's last pass are
    affected by the rounding.  If it would leave a source without any, the one
    document that the mix takes words from stays.  Documents without words are
    left out.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = stored(_taken(docs, **options).where("taken > 0").select(F.col("doc_id").alias("_id"), "source_no", times.alias("_times")), "times-taken")
    # Only a source's last document is taken in part before all others are taken whole.
    lost = taken.groupBy("source_no").agg(F.max("_times").alias("_most")).where("_most = 0")
    taken = taken.join(F.broadcast(lost), "source_no", "left").withColumn("_times", F.when(F.col("_most") == 0, 1).otherwise(F.col("_times")))
    taken = taken.where(F.col("_times") > 0).groupBy("_id").agg(F.max("_times").alias("_times"))
    chosen = docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"]))
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents and report what is taken from each."""
    return words_taken(documents(spark, sf_dir))
