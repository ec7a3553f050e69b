"""Exact deduplication: a Bloom filter of repeated hashes lets unique rows skip the shuffle.

The first pass marks every filter bit that two or more rows hit.  In the
second pass a row whose bits are not all marked has no copy anywhere and goes
straight to the result; only the remaining rows are grouped by their text hash.
A false positive merely sends a unique row through the grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.llm.common import documents, stored

# One filter block is a bitmap of 32,768 bits (4 KB), the size of Spark's bitmap functions.
BLOCK_BITS = 32_768
# At most 4,096 blocks: the broadcast filter never exceeds 16 MB, whatever the input's size.
BLOCKS = 4_096


def text_hash(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text in UTF-8; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _filter_keys(sha: Column, blocks: int) -> list[Column]:
    """Block number and the two bit positions of a hash."""
    first, second = F.xxhash64(sha), F.xxhash64(sha, F.lit(1))
    return [
        F.pmod(first, F.lit(blocks)).cast("int").alias("_block"),
        F.pmod(F.shiftright(first, 32), F.lit(BLOCK_BITS)).cast("int").alias("_bit1"),
        F.pmod(second, F.lit(BLOCK_BITS)).cast("int").alias("_bit2"),
    ]


def repeated_filter(hashes: DataFrame, sha: str, blocks: int = BLOCKS) -> DataFrame:
    """First pass: one bitmap per block, with the bits that at least two rows hit.

    Hits are counted before they are shuffled, so a text that fills a third of
    the table sends one row per task.
    """
    hits = hashes.select(*_filter_keys(F.col(sha), blocks)).select(
        "_block", F.explode(F.array_distinct(F.array("_bit1", "_bit2"))).alias("_bit")
    )
    repeated = hits.groupBy("_block", "_bit").agg(F.count("*").alias("_hits")).where(F.col("_hits") > 1)
    return repeated.groupBy("_block").agg(F.bitmap_construct_agg(F.col("_bit").cast("long")).alias("_bitmap"))


def _marked(bitmap: Column, bit: Column) -> Column:
    byte = F.substr(bitmap, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.getbit(value, bit % 8) == 1, F.lit(False))


def possibly_repeated(rows: DataFrame, sha: str, bloom: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Second pass: ``rows`` with ``_maybe``, false where the row certainly has no copy."""
    keyed = rows.select("*", *_filter_keys(F.col(sha), blocks)).join(F.broadcast(bloom), "_block", "left")
    both = _marked(F.col("_bitmap"), F.col("_bit1")) & _marked(F.col("_bitmap"), F.col("_bit2"))
    return keyed.withColumn("_maybe", both).drop("_block", "_bit1", "_bit2", "_bitmap")


def exact_copies(docs: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """One row per document with the decision on it: which copy of its text stays.

    Texts are equal when identical; null counts as empty.  The row with the
    largest ``doc_id`` stays, null ids being the smallest; of repeated rows with
    that id exactly one is kept.  Returns ``doc_id, keep_id, group_size, kept,
    text_sha256``; other columns of ``docs`` are not read.
    """
    rows = stored(docs.select("doc_id", text_hash(F.col("text")).alias("text_sha256")), "text-hashes")
    bloom = stored(repeated_filter(rows, "text_sha256", blocks), "repeated-bits")
    marked = possibly_repeated(rows, "text_sha256", bloom, blocks)
    unique = marked.where(~F.col("_maybe")).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    # Repeated rows with one id collapse first, which also spreads a frequent text over its ids.
    same_id = marked.where("_maybe").groupBy("text_sha256", "doc_id").agg(F.count("*").alias("_rows"))
    groups = same_id.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.sum("_rows").alias("group_size"))
    decided = same_id.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows"))).alias("_copy"),
        "text_sha256",
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)
    return unique.unionByName(decided.withColumn("kept", kept).drop("_copy"))


def without_copies(docs: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with one row of every distinct text: the one with the largest ``doc_id``.

    Rows without copies are not shuffled; of the others, only hashes and ids
    are grouped, and each text moves once, keyed by hash and id.
    """
    hashed = docs.withColumn("_sha", text_hash(F.col("text")))
    hashes = stored(hashed.select("_sha", "doc_id"), "text-hashes")
    bloom = stored(repeated_filter(hashes, "_sha", blocks), "repeated-bits")
    winners = (
        possibly_repeated(hashes, "_sha", bloom, blocks)
        .where("_maybe")
        .groupBy("_sha")
        .agg(F.max("doc_id").alias("_keep"))
    )
    marked = possibly_repeated(hashed, "_sha", bloom, blocks)
    same = (F.col("d._sha") == F.col("w._sha")) & F.col("d.doc_id").eqNullSafe(F.col("w._keep"))
    chosen = marked.where("_maybe").alias("d").join(winners.alias("w"), same, "left_semi")
    return marked.where(~F.col("_maybe")).unionByName(chosen.dropDuplicates(["_sha"])).select(*docs.columns)


def exact_copy_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decide for every row of ``documents`` whether it stays or is a copy."""
    return exact_copies(documents(spark, sf_dir))


EXACT_COPY_DECISIONS_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       row_number() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""
