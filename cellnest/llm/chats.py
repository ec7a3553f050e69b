"""Chat logs as training text: collapse cumulative snapshots, then render what remains.

Chat services often log a conversation anew after every turn, so most logged
conversations are beginnings of longer ones.  Rolling hashes of each prefix
of turns find them without comparing conversations with one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` with ``_place`` (from 1) and ``_h1, _h2``: a hash of all turns up to this one.

    Each turn's hash covers its place, so the exclusive or of the hashes
    depends on their order.  Turns are ordered by ``turn``, nulls first, then
    role and text; gaps and repeated numbers don't matter.
    """
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.withColumn("_place", F.row_number().over(order))
    rolling = order.rowsBetween(W.unboundedPreceding, 0)
    # Nulls would be skipped by the hash function and are therefore marked.
    content = ["_place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return placed.withColumns({f"_h{i}": F.bit_xor(F.xxhash64(*content, F.lit(i))).over(rolling) for i in (1, 2)})


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that are not the beginning of another one, with ``_place``.

    Of conversations with the same turns, the one with the smallest ``conv_id``
    stays.  Turns without a ``conv_id`` belong to no conversation and are left out.
    """
    hashed = prefix_hashes(turns.where(F.col("conv_id").isNotNull()))
    length = W.partitionBy("conv_id")
    prefixes = hashed.select("conv_id", "_place", "_h1", "_h2", F.max("_place").over(length).alias("_length"))
    ends = prefixes.where(F.col("_place") == F.col("_length")).select("conv_id", "_place", "_h1", "_h2")
    # One row per prefix, however many conversations begin with it.
    same = ["_place", "_h1", "_h2"]
    longer = prefixes.where(F.col("_place") < F.col("_length")).select(*same).distinct()
    kept = ends.join(longer, same, "left_anti").groupBy(*same).agg(F.min("conv_id").alias("conv_id"))
    return hashed.join(kept.select("conv_id"), "conv_id", "left_semi").select(*turns.columns, "_place")


def render_turn(role: Column, text: Column) -> Column:
    """One turn in ChatML; a missing role is ``unknown``, a missing text is empty.

    Markers inside a text are taken apart, so that no turn can imitate another.
    """
    safe = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")
    return F.concat(F.lit(TURN_START), F.coalesce(role, F.lit("unknown")), F.lit("\n"), safe, F.lit(f"{TURN_END}\n"))


def chat_texts(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, chat`` of every maximal conversation, its turns rendered in order."""
    rendered = maximal_conversations(turns).select("conv_id", F.struct("_place", render_turn(F.col("role"), F.col("text")).alias("turn")).alias("t"))
    parts = rendered.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return parts.select("conv_id", F.size("t").cast("long").alias("n_turns"), F.array_join("t.turn", "").alias("chat"))


def conversation_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render the ``conversations`` table for training."""
    return chat_texts(spark.read.parquet(f"{sf_dir}/conversations.parquet"))


CONVERSATION_TEXTS_SQL = r"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS place
    FROM conversations WHERE conv_id IS NOT NULL
), whole AS (
    SELECT conv_id, count(*) AS n_turns,
           list(struct_pack(role := role, text := text) ORDER BY place) AS turns,
           string_agg('<|im_start|>' || coalesce(role, 'unknown') || chr(10)
               || regexp_replace(coalesce(text, ''), '<\|(im_start|im_end)\|>', '< |\1| >', 'g') || '<|im_end|>' || chr(10), '' ORDER BY place) AS chat
    FROM placed GROUP BY conv_id
)
SELECT conv_id, n_turns, chat FROM whole a
WHERE NOT EXISTS (
    SELECT 1 FROM whole b
    WHERE b.turns[:a.n_turns] = a.turns AND (b.n_turns > a.n_turns OR (b.n_turns = a.n_turns AND b.conv_id < a.conv_id))
)
"""
