"""Web archives: write and read WARC records, and assemble the records of a capture.

Crawlers store the request, the response and metadata of one capture as
separate records that name each other by id.  ``captures`` brings them together
in one nested row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.llm.common import stored

VERSION = "WARC/1.1"
END = "\r\n"
# Records that a capture is made of; the others only accompany one.
PRIMARY = ("response", "revisit", "resource")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = {
    "WARC-Type": "record_type",
    "WARC-Record-ID": "record_id",
    "WARC-Target-URI": "target_uri",
    "WARC-Date": "date",
    "WARC-Refers-To": "refers_to",
    "WARC-Payload-Digest": "payload_digest",
    "Content-Type": "content_type",
}
RECORD = ", ".join(f"{c} string" for c in HEADERS.values()) + ", concurrent_to array<string>, block_bytes long, payload_bytes long, truncated boolean"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the payload's SHA-1; a null payload counts as empty."""
    sha = F.sha1(F.coalesce(payload, F.lit("")))
    # Forty bits at a time are ten hex and eight base32 digits; conv() numbers the latter 0-9, A-V.
    digits = [F.lpad(F.conv(F.substring(sha, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def first_seen(pages: DataFrame, digest: str, key: str) -> DataFrame:
    """``pages`` with ``original``: the largest ``key`` among the rows with the same digest.

    Only digests that occur more than once are joined back.
    """
    groups = pages.groupBy(digest).agg(F.max(key).alias("_largest"), F.count("*").alias("_n")).where(F.col("_n") > 1)
    joined = pages.join(groups.select(digest, "_largest"), digest, "left")
    return joined.withColumn("original", F.coalesce("_largest", key)).drop("_largest")


def _record_text() -> Column:
    """A record's header and block as text; null fields have no header line."""
    block = F.coalesce(F.col("block"), F.lit(""))
    lines = [F.lit(VERSION)]
    lines += [F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{name}: "), F.col(c))) for name, c in HEADERS.items()]
    concurrent = F.transform(F.col("concurrent_to"), lambda other: F.concat(F.lit("WARC-Concurrent-To: "), other))
    lines.append(F.when(F.size(concurrent) > 0, F.array_join(concurrent, END)))
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(END, *lines), F.lit(END * 2), block)


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records to a new folder of gzipped archives, one for each partition.

    ``records`` has the columns that HEADERS names, ``concurrent_to`` (an array of
    record ids) and ``block``, the record's content as text.
    """
    # The writer ends each record with a newline; with what stands here that makes two empty lines.
    text = F.concat(_record_text(), F.lit("\r\n\r")).alias("value")
    records.select(text).write.option("lineSep", "\n").option("compression", "gzip").text(folder)


def _finish(header: list[bytes], block: bytes, whole: bool) -> dict:
    found: dict = {"concurrent_to": [], "truncated": not whole, "block_bytes": len(block), "block": block}
    for line in header:
        name, _, value = line.decode("utf-8", "replace").partition(":")
        if name.lower() == "warc-concurrent-to":
            found["concurrent_to"].append(value.strip())
        elif column := _COLUMNS.get(name.lower()):
            found[column] = value.strip()
    http = (found.get("content_type") or "").startswith("application/http")
    found["payload_bytes"] = max(0, len(block) - (block.find(b"\r\n\r\n") + 4)) if http and b"\r\n\r\n" in block else 0 if http else len(block)
    return found


_COLUMNS = {name.lower(): column for name, column in HEADERS.items()}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Records from lines in file order; blocks are cut by their length, whatever they contain."""
    header: list[bytes] | None = None
    block: list[bytes] = []
    missing, current = -1, None
    for batch in batches:
        for file, line in zip(batch.column("file").to_pylist(), batch.column("line").to_pylist(), strict=True):
            if file != current:
                if header is not None:
                    yield _finish(header, b"\r\n".join(block), False)
                header, block, missing, current = None, [], -1, file
            if header is None:
                if line.startswith(b"WARC/"):
                    header = []
            elif missing < 0:
                if line:
                    header.append(line)
                    continue
                lengths = [h.partition(b":")[2] for h in header if h.lower().startswith(b"content-length:")]
                missing = int(lengths[0]) if lengths else 0
                if not missing:
                    yield _finish(header, b"", True)
                    header, missing = None, -1
            else:
                block.append(line[:missing])
                missing -= len(line) + 2
                if missing <= 0:
                    # The block may end within the line break that follows this line.
                    tail = b"\r\n"[: missing + 2] if missing > -2 else b""
                    yield _finish(header, b"\r\n".join(block) + tail, True)
                    header, block, missing = None, [], -1
    if header is not None:
        yield _finish(header, b"\r\n".join(block), False)


def read_archives(spark: SparkSession, folder: str, blocks: bool = True) -> DataFrame:
    """Records of all gzipped archives in a folder, with ``block`` (bytes) if wanted.

    ``payload_bytes`` counts what follows the HTTP header in HTTP records.  Each
    archive is read by one task as a stream of lines, so no archive and no more than
    one record has to fit into memory.  A record cut off by the end of its archive
    is marked ``truncated``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        held = 0
        for record in _parse(batches):
            if not blocks:
                record.pop("block")
            rows.append(record)
            held += record["block_bytes"] if blocks else 1_000
            if held > 8_000_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    fields = [(c, pa.string()) for c in HEADERS.values()]
    fields += [("concurrent_to", pa.list_(pa.string())), ("block_bytes", pa.int64()), ("payload_bytes", pa.int64()), ("truncated", pa.bool_())]
    schema = pa.schema(fields + [("block", pa.binary())] * blocks)
    lines = spark.read.option("lineSep", END).text(folder)
    numbered = lines.select(F.xxhash64(F.input_file_name()).alias("file"), F.col("value").cast("binary").alias("line"))
    return numbered.mapInArrow(run, RECORD + ", block binary" * blocks)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id, response, requests, metadata``.

    A response, revisit or resource makes a capture.  Requests and other records
    belong to it if either names the other in WARC-Concurrent-To, directly or through
    any number of further companions.  Records that belong to no capture are left out; one that
    names several captures belongs to each.  ``records`` is read several times:
    store it first if it is costly.
    """
    fields = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    primary = F.col("record_type").isin(*PRIMARY)
    named = records.select("record_id", primary.alias("primary"), F.explode("concurrent_to").alias("other"))
    main = records.where(primary).select("record_id", fields.alias("response"))
    ids = main.select(F.col("record_id").alias("capture"))
    # Links that start at a companion, and links from a capture's own record.
    up = named.where(~F.col("primary")).select(F.col("record_id").alias("companion"), "other")
    down = named.where("primary").select(F.col("other").alias("companion"), F.col("record_id").alias("capture"))
    direct = up.join(ids, up["other"] == ids["capture"]).select("companion", "capture").union(down).distinct()
    # Most archives link every companion to its capture; only links between companions need further steps.
    between = up.join(ids, up["other"] == ids["capture"], "left_anti").where(F.col("companion") != F.col("other"))
    between = stored(between.select(F.col("companion").alias("via"), F.col("other").alias("next")), "companion-links")
    belongs = direct
    if not between.isEmpty():
        both = between.union(between.select("next", "via")).distinct()
        belongs = newest = stored(direct, "capture-members")
        while not newest.isEmpty():
            reached = newest.join(both, newest["companion"] == both["via"]).select(F.col("next").alias("companion"), "capture").distinct()
            newest = stored(reached.join(belongs, ["companion", "capture"], "left_anti"), "capture-members")
            belongs = belongs.union(newest)
    belongs = belongs.where(F.col("companion") != F.col("capture"))
    others = records.where(~primary).select(F.col("record_id").alias("companion"), "record_type", fields.alias("record"))
    request = F.col("record_type") == "request"
    joined = others.join(belongs, "companion").groupBy("capture").agg(
        F.array_sort(F.collect_list(F.when(request, F.col("record")))).alias("requests"),
        F.array_sort(F.collect_list(F.when(~request, F.col("record")))).alias("metadata"),
    )
    return main.join(joined, main["record_id"] == joined["capture"], "left").select("record_id", "response", "requests", "metadata")
