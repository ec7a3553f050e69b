"""Sharding along a Hilbert curve, so that files can be skipped on several columns at once.

Language, source and length are each quantised to 16 steps, names in sorted order and
steps of about equally many rows; the cell they form has a place on a Hilbert curve.  The curve is cut into runs of equal
bytes, one per shard.  Neighbours on the curve are close in every dimension,
so each shard covers a narrow range of all three.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellnest.llm.common import before, documents, stored

SHARDS = 16
BITS = 4
STEPS = 1 << BITS
# Texts of one cell are ordered by hash in this many buckets.
BUCKETS = 256
# Groups of equal texts above a shard's bytes divided by this get their shards one by one, before all others.
LARGE_GROUPS = 64


def hilbert_index(point: tuple[int, ...], bits: int = BITS) -> int:
    """Place of a cell on the Hilbert curve through a grid of ``2 ** bits`` steps a side.

    The curve's state is a pair: the axes' order is turned and mirrored from
    cell to cell, which is undone from the coarsest bit to the finest; the
    Gray code of what remains gives the digits of the index.
    """
    axes, n = list(point), len(point)
    for level in range(bits - 1, 0, -1):
        half = 1 << level
        low = half - 1
        for i in range(n):
            if axes[i] & half:
                axes[0] ^= low
            else:
                swap = (axes[0] ^ axes[i]) & low
                axes[0] ^= swap
                axes[i] ^= swap
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if axes[-1] >> level & 1:
            flip ^= (1 << level) - 1
    axes = [a ^ flip for a in axes]
    index = 0
    for level in range(bits - 1, -1, -1):
        for a in axes:
            index = index << 1 | (a >> level & 1)
    return index


def curve(spark: SparkSession) -> DataFrame:
    """Every cell with its place on the curve: a fixed table of 4,096 rows."""
    cells = [(x, y, z, hilbert_index((x, y, z))) for x in range(STEPS) for y in range(STEPS) for z in range(STEPS)]
    return spark.createDataFrame(cells, "_lang int, _source int, _length int, curve_index int")


def name_steps(rows: DataFrame, column: str) -> Column:
    """The step of a text column's value: names in sorted order, each step holding about equally many rows.

    Only the first name of each step comes to the driver.  Nulls come first.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    ranged = stored(counts.repartitionByRange(column).withColumn("_part", F.spark_partition_id()), f"names-{column}")
    total = ranged.agg(F.sum("_n")).first()[0] or 1
    middle = F.col("_before") + F.col("_n") / 2
    step = F.least(F.floor(middle * STEPS / total), F.lit(STEPS - 1)).cast("int")
    firsts = before(ranged, [], "_part", [column], F.col("_n"), "_before").groupBy(step.alias("step")).agg(F.min(column).alias("first")).collect()
    return F.greatest(F.lit(0), F.lit(0), *[F.when(F.col(column) >= r["first"], r["step"]) for r in firsts])


def place_large(groups: list[tuple[bytes, float, int]], share: float, shards: int) -> tuple[list[tuple[bytes, int]], list[int]]:
    """Choose a shard for each ``(text, bytes before it on the curve, bytes)``; also return the bytes that each shard got.

    The largest choose first: the shard nearest to their place that has room, or else the emptiest.
    """
    load, chosen = [0] * shards, []
    for text, at, size in sorted(groups, key=lambda g: (-g[2], g[0])):
        wish = min(int(at / share), shards - 1)
        free = [s for s in range(shards) if load[s] + size <= share]
        shard = min(free, key=lambda s: (abs(s - wish), s)) if free else min(range(shards), key=lambda s: (load[s], s))
        load[shard] += size
        chosen.append((text, shard))
    return chosen, load


def curve_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every document a shard and a slot in it.

    Sizes are the text's bytes in UTF-8 plus one; a null text has no bytes and
    counts as empty.  Shards are nearly equal in bytes.  Documents with equal texts lie in one shard,
    at the place of the smallest id among them, unless no shard can hold them: then
    they are spread over the stretch of the curve they take up.  Slots are gapless from 0 and follow the curve.  Returns
    ``doc_id, size, text_crc32, shard, slot, curve_index``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("_text"),
            "lang",
            "source",
        ),
        "shard-rows",
    )
    lead = F.min_by(F.struct("lang", "source", "size"), F.struct("doc_id", "source", "lang"))
    groups = rows.groupBy("_text").agg(lead.alias("_lead"), F.sum("size").alias("_bytes"))
    placed = groups.select("_text", "_bytes", "_lead.*").select(
        "_text",
        "_bytes",
        name_steps(rows, "lang").alias("_lang"),
        name_steps(rows, "source").alias("_source"),
        F.least(F.floor(F.log2(F.col("size"))), F.lit(STEPS - 1)).cast("int").alias("_length"),
        F.pmod(F.xxhash64("_text"), F.lit(BUCKETS)).cast("int").alias("_bucket"),
    )
    placed = stored(placed.join(F.broadcast(curve(docs.sparkSession)), ["_lang", "_source", "_length"]), "shard-groups")
    total = placed.agg(F.sum("_bytes")).first()[0] or 1
    share = total / shards
    # At most LARGE_GROUPS groups for each shard are large: they are placed first, the others fill what is left.
    by_cell = {r["curve_index"]: r["_bytes"] for r in placed.groupBy("curve_index").agg(F.sum("_bytes").alias("_bytes")).collect()}
    starts = dict(zip(sorted(by_cell), accumulate((by_cell[c] for c in sorted(by_cell)), initial=0)))
    large = placed.where((F.col("_bytes") > share / LARGE_GROUPS) & (F.col("_bytes") <= share)).collect()
    chosen, load = place_large([(bytes(g["_text"]), starts[g["curve_index"]], g["_bytes"]) for g in large], share, shards)
    room = [max(share - x, 0) for x in load]
    rest = max(total - sum(load), 1) / max(sum(room), 1)
    ends = [x * rest for x in accumulate(room)][:-1]
    fixed = docs.sparkSession.createDataFrame(chosen, "_text binary, _fixed int")
    placed = placed.join(F.broadcast(fixed), "_text", "left").withColumn("_flow", F.when(F.col("_fixed").isNull(), F.col("_bytes")).otherwise(0))
    # Bytes before a group on the curve: those of earlier cells, of earlier buckets, and within its bucket.
    cells = placed.groupBy("curve_index").agg(F.sum("_flow").alias("_cell_bytes"))
    earlier = W.orderBy("curve_index").rowsBetween(W.unboundedPreceding, -1)
    offsets = cells.select("curve_index", F.coalesce(F.sum("_cell_bytes").over(earlier), F.lit(0)).alias("_cell_start"))
    ordered = before(placed, ["curve_index"], "_bucket", ["_text"], F.col("_flow"), "_start").join(F.broadcast(offsets), "curve_index")
    start = F.col("_cell_start") + F.col("_start")
    at = ordered.select("_text", "curve_index", start.alias("_start"), "_bytes", "_fixed", (F.col("_bytes") > share).alias("_spread"))
    # A group goes where its middle lies; a spread one deals its rows evenly along its stretch.
    part = F.when(F.col("_spread"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)).otherwise(0.5)
    position = F.col("_start") + part * F.col("_bytes")
    passed = F.size(F.filter(F.lit(ends).cast("array<double>"), lambda end: end <= position)) if ends else F.lit(0)
    sharded = stored(
        rows.join(at, "_text").select(
            "doc_id",
            "size",
            "text_crc32",
            F.coalesce("_fixed", passed).alias("shard"),
            "curve_index",
            F.xxhash64("_text", "doc_id").alias("_order"),
        ),
        "sharded-rows",
    )
    stretch = F.col("curve_index") * 16 + F.pmod(F.col("_order"), F.lit(16))
    slots = before(sharded.withColumn("_stretch", stretch), ["shard"], "_stretch", ["_order", "doc_id"], F.lit(1), "slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "curve_index")


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, file_rows: int = 1_000_000) -> None:
    """Write ``docs`` as Parquet, one folder per shard, in the order of their slots.

    Each file holds a short stretch of the curve, so its minima and maxima of
    language, source and length let a reader skip it.  ``doc_id`` must be unique.
    """
    places = curve_shards(docs, shards).select(F.col("doc_id").alias("_id"), "shard", F.col("slot").alias("_slot"))
    placed = docs.drop("shard").join(places, docs["doc_id"].eqNullSafe(places["_id"])).drop("_id")
    ranged = placed.repartitionByRange("shard", F.floor(F.col("_slot") / file_rows)).sortWithinPartitions("shard", "_slot")
    ranged.drop("_slot").write.partitionBy("shard").option("maxRecordsPerFile", file_rows).parquet(folder)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents into 16 shards of nearly equal bytes along the curve."""
    places = curve_shards(documents(spark, sf_dir))
    return places.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_index"
    )
