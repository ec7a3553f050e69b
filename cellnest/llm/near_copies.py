"""Near-duplicate documents: an exact Jaccard join of word n-gram sets, and its connected groups.

Sets of similar size share a band, and those that also share a run of minimum
hashes meet in a tile.  Each set has so many runs that a pair which is just
similar enough misses all common tiles with a chance of one in a billion.  Only
sets that meet in a tile are compared:

1. every set of a tile is compared with hubs of its tiles, which is linear in
   the tiles' sizes and joins most copies into groups;
2. sets of different groups that still share a tile are compared by bitmaps: the
   differing bits bound the overlap from above;
3. what passes is settled by intersecting the sorted shingle arrays.

No pair is listed whose sets are in one group already, so a family of thousands of
near copies costs about as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnest.llm.common import documents, stored

# Rows of one tile that meet in one task when sets of different groups are compared.
TILE_ROWS = 2_000
# The set filter sent to all tasks has this many bits: 16 MB, whatever the input's size.
FILTER_BITS = 1 << 27
BLOCK_BITS = 1 << 15
TEXT_PIECE = 1 << 20
# Chance that a pair right at the threshold shares no tile, and the most runs and hashes spent on it.
MISSED = 1e-9
MOST_RUNS, MOST_HASHES = 40, 170
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M2
    return x ^ (x >> np.uint64(27))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles.

    Words are parted by ASCII white space and compared without regard to the case
    of A-Z.  A text with fewer words is one shingle; without words, none.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    hashes, start = [], 0
    while start < len(data):
        # Long texts are split piece by piece, each ending where a word ends.
        end = start + TEXT_PIECE
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        words = data[start:end].split()
        hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        start = end
    words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    if not len(words):
        return words
    span = min(width, len(words))
    rolled = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        rolled = rolled * _M1 + words[i : len(words) - span + 1 + i]
    rolled = np.sort(_mix(rolled))
    return rolled[np.concatenate(([True], rolled[1:] != rolled[:-1]))]


@dataclass(frozen=True)
class Likeness:
    """Sets are linked when 100 * intersection >= percent * union."""

    width: int = 5
    percent: int = 80

    def most_different(self, sizes: int) -> int:
        """Most shingles in which two linked sets with ``sizes`` shingles together can differ."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        common = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * common >= self.percent * (len(a) + len(b) - common)

    @cached_property
    def _edges(self) -> list[int]:
        """Smallest set size of each band; the first band's sets are linked only when equal."""
        same = 1
        while not self.most_different(2 * (same + 1)):
            same += 1
        edges = [1, same + 1]
        while edges[-1] < 1 << 40:
            edges.append(2 * edges[-1])
        return edges

    @cached_property
    def _seeds(self) -> np.ndarray:
        """Seeds of the minimum hashes: one row for each run, as long as the limits allow."""
        fitting = []
        for length in range(1, 20):
            runs = int(np.ceil(np.log(MISSED) / np.log1p(-((self.percent / 100) ** length)))) if self.percent < 100 else 1
            if runs <= MOST_RUNS and runs * length <= MOST_HASHES or length == 1:
                fitting.append((runs, length))
        runs, length = fitting[-1]
        return _mix(np.arange(1, runs * length + 1, dtype=np.uint64) * _M1).reshape(runs, length)

    def bands(self, size: int) -> list[tuple[int, int]]:
        """``(band, bitmap bits)`` of each band in which a set of this size meets larger or equal partners."""
        low = int(np.searchsorted(self._edges, size, "right")) - 1
        high = int(np.searchsorted(self._edges, 100 * size // self.percent, "right"))
        most = [(band, self.most_different(2 * (self._edges[band + 1] - 1))) for band in range(low, high)]
        return [(band, max(64, 1 << (8 * m).bit_length())) for band, m in most if m]

    def tile_keys(self, grams: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """``(band, bitmap bits, keys)``: one key for each run of minimum hashes."""
        bands = self.bands(len(grams)) if len(grams) else []
        if not bands:
            return []
        seeds = self._seeds.reshape(-1, 1)
        least = np.full(len(seeds), ~np.uint64(0))
        for start in range(0, len(grams), 4_096):
            least = np.minimum(least, ((grams[start : start + 4_096] ^ seeds) * (seeds | np.uint64(1))).min(axis=1))
        runs = least.reshape(self._seeds.shape)
        keys = np.arange(len(runs), dtype=np.uint64)
        for column in runs.T:
            keys = _mix(keys * _M1 + column)
        return [(band, bits, _mix(keys + np.uint64(band))) for band, bits in bands]


def _bitmap(grams: np.ndarray, bits: int) -> np.ndarray:
    """Bits flipped once for each shingle: two sets differ in at least as many shingles as bits."""
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _key(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def _node(key: bytes) -> int:
    return int.from_bytes(key[:8], "little", signed=True)


def shingle_sets(docs: DataFrame, like: Likeness) -> DataFrame:
    """``doc_id``, the size of its shingle set and the set's 128-bit key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), like.width) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_key, sets), pa.binary())],
                names=["doc_id", "n_shingles", "key"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, key binary")


def _hubs(tile: np.ndarray, node: np.ndarray) -> np.ndarray:
    """For rows sorted by tile: the position of each tile's first row."""
    first = np.concatenate(([True], tile[1:] != tile[:-1]))
    return np.maximum.accumulate(np.where(first, np.arange(len(tile)), 0))


def hub_pairs(docs: DataFrame, like: Likeness) -> DataFrame:
    """Pairs ``(hub, node)`` of sets that share a tile: each set with one hub of each of its tiles.

    Rows of a tile are first paired within their batch and only one of them is
    shuffled, so a tile that holds a third of all documents stays small.
    """

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, np.ndarray] = {}
            for text in batch.column("text"):
                grams = shingles(text.as_py(), like.width)
                node = _node(_key(grams))
                if node not in seen:
                    seen[node] = np.concatenate([np.zeros(0, np.uint64), *(keys for _, _, keys in like.tile_keys(grams))])
            node = np.repeat(np.fromiter(seen, np.int64, len(seen)), [len(k) for k in seen.values()])
            if not len(node):
                continue
            tile = np.concatenate(list(seen.values())).view(np.int64)
            # Each tile has an order of its own, so that a set meets different hubs in its tiles.
            order = np.lexsort((node ^ tile, tile))
            tile, node = tile[order], node[order]
            hub = _hubs(tile, node)
            alone = hub == np.arange(len(hub))
            pairs = np.unique(np.stack((node[hub[~alone]], node[~alone]), axis=1), axis=0)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            hubs = pa.concat_arrays([pa.nulls(int(alone.sum()), pa.int64()), pa.array(pairs[:, 0])])
            # Pairs found already travel under a key of their own.
            keys = np.concatenate((tile[alone], pairs[:, 0] ^ pairs[:, 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.concatenate((node[alone], pairs[:, 1]))), hubs], names=["tile", "node", "hub"]
            )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_tile, last_hub = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            done = batch.filter(batch.column("hub").is_valid())
            yield pa.RecordBatch.from_arrays([done.column("hub"), done.column("node")], names=["hub", "node"])
            rest = batch.filter(batch.column("hub").is_null())
            if not rest.num_rows:
                continue
            tile = np.concatenate((last_tile, rest.column("tile").to_numpy()))
            node = np.concatenate((last_hub, rest.column("node").to_numpy()))
            hub = node[_hubs(tile, node)]
            other = hub != node
            last_tile, last_hub = tile[-1:], hub[-1:]
            yield pa.RecordBatch.from_arrays([pa.array(hub[other]), pa.array(node[other])], names=["hub", "node"])

    rows = docs.select("text").mapInArrow(tiles, "tile long, node long, hub long")
    return rows.repartition("tile").sortWithinPartitions("tile", F.col("node").bitwiseXOR(F.col("tile"))).mapInArrow(pairs, "hub long, node long").distinct()


def _filter(nodes: DataFrame) -> np.ndarray:
    """A bitmap of hashed nodes, of fixed size, that every task can hold."""
    bit = F.pmod("node", F.lit(FILTER_BITS))
    blocks = nodes.select(F.floor(bit / BLOCK_BITS).alias("block"), (bit % BLOCK_BITS).alias("bit"))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in blocks.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        start = row["block"] * BLOCK_BITS // 8
        bitmap[start : start + BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _candidate_sets(docs: DataFrame, nodes: DataFrame, like: Likeness) -> DataFrame:
    """``node, key, grams`` of each distinct set among ``nodes``; ``grams`` are its sorted hashes as bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(_filter(nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            found: dict[bytes, bytes] = {}
            for text in batch.column("text"):
                grams = shingles(text.as_py(), like.width)
                key = _key(grams)
                bit = _node(key) % FILTER_BITS
                if bitmap[bit >> 3] >> (bit & 7) & 1:
                    found[key] = grams.tobytes()
            keys = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_node, keys), pa.int64()), pa.array(keys, pa.binary()), pa.array(found.values(), pa.binary())],
                names=["node", "key", "grams"],
            )

    sets = docs.select("text").mapInArrow(run, "node long, key binary, grams binary")
    return sets.join(nodes, "node", "left_semi").dropDuplicates(["key"])


def _linked(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """Those of the pairs ``(a, b)`` of keys whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("grams_a"), batch.column("grams_b"), strict=True)
            keep = [like.linked(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)) for a, b in both]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("key").alias("a"), F.col("grams").alias("grams_a"))
    two = sets.select(F.col("key").alias("b"), F.col("grams").alias("grams_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(run, "a binary, b binary")


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for all nodes of the links ``(a, b)``: the smallest node they are connected with.

    Each round a node, and with it the root of its tree, takes the smallest root
    above its neighbours, so whole trees move at once and the rounds grow with the
    logarithm of the longest path.  Rounds are stored, so a lost executor costs one
    round at most.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    roots = _with_above(roots.select("node", F.least("node", "root").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy("a").agg(F.min("above").alias("near"))
        met = roots.join(near, roots["node"] == near["a"])
        own = F.struct("node", F.least("above", "near").alias("root"), F.col("root").alias("was"))
        tree = F.struct(F.col("root").alias("node"), F.col("near").alias("root"), F.lit(None).cast(roots.schema["root"].dataType).alias("was"))
        nearer = met.select(F.inline(F.array(own, tree))).groupBy("node").agg(F.min("root").alias("root"), F.max("was").alias("was"))
        roots = _with_above(nearer.select("node", "root", (F.col("root") != F.col("was")).alias("moved")))
    return roots.select("node", "root")


def _with_above(roots: DataFrame) -> DataFrame:
    """Store ``roots`` with ``above``: the root of each node's root."""
    above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
    return stored(roots.join(above, "root").select("node", "root", "above", "moved"), "roots")


def _tile_members(sets: DataFrame, like: Likeness) -> DataFrame:
    """``tile, key, n, bits`` for each tile of each set; ``bits`` is the set's bitmap in the tile's band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data in zip(batch.column("key"), batch.column("grams"), strict=True):
                grams = np.frombuffer(data.as_py(), np.uint64)
                for band, bits, keys in like.tile_keys(grams):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key.as_py()], pa.binary()), pa.array([band]), pa.array([len(grams)]), pa.array([_bitmap(grams, bits)]), pa.array([keys.view(np.int64)])],
                        names=["key", "band", "n", "bits", "tiles"],
                    )

    return sets.select("key", "grams").mapInArrow(run, "key binary, band long, n long, bits array<long>, tiles array<long>")


def _allowed(like: Likeness) -> Column:
    """Whether sizes and bitmaps of the sets ``a`` and ``b`` leave room for enough overlap."""
    differ = F.aggregate(
        F.zip_with("a.bits", "b.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    return (100 * F.least("a.n", "b.n") >= like.percent * F.greatest("a.n", "b.n")) & (
        differ * (100 + like.percent) <= (F.col("a.n") + F.col("b.n")) * (100 - like.percent)
    )


def _other_hubs(pairs: DataFrame, members: DataFrame, like: Likeness) -> DataFrame:
    """Those of the pairs ``(a, b)`` that are still in different groups and that their bitmaps allow to be linked."""
    one, two = members.alias("a"), members.alias("b")
    met = pairs.join(one, F.col("left") == F.col("a.key")).join(two, (F.col("right") == F.col("b.key")) & (F.col("a.band") == F.col("b.band")))
    return met.where((F.col("a.root") != F.col("b.root")) & _allowed(like)).select(F.col("left").alias("a"), F.col("right").alias("b")).distinct()


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with ``root``, the group that the links put each set into."""
    roots = connected(links).select(F.col("node").alias("key"), "root")
    return members.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))


def _main_groups(rows: DataFrame) -> DataFrame:
    """``tile, main, blocks``: the group with the most rows in each tile, the smallest of equals, and the tile's blocks."""
    # Spark's mode tells binary values apart by reference, so it counts their hex strings.
    main = F.unhex(F.mode(F.hex("root"), True))
    return rows.groupBy("tile").agg(main.alias("main"), F.ceil(F.count("*") / TILE_ROWS).alias("blocks"))


def _open_pairs(grouped: DataFrame, like: Likeness) -> DataFrame:
    """Pairs of sets in different groups that share a tile and that their bitmaps allow to be linked."""
    rows = grouped.select("key", "band", "root", F.explode("tiles").alias("tile"))
    mixed = rows.groupBy("tile").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where(F.col("_low") != F.col("_high"))
    rows = stored(rows.join(mixed.select("tile"), "tile", "left_semi"), "open-tiles")
    # Every pair has a member outside the tile's main group: those go to all blocks of the tile, the others to one.
    # Both sides of the join must see the same main group, so it is stored.
    tiles = stored(_main_groups(rows), "main-groups")
    bits = grouped.select("key", "band", "n", "bits")
    rows = rows.join(tiles, "tile").join(bits, ["key", "band"])
    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    a = rows.where(F.col("root") != F.col("main")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).alias("a")
    b = rows.withColumn("block", block).alias("b")
    once = (F.col("b.root") == F.col("b.main")) | (F.col("a.root") < F.col("b.root"))
    met = (
        (F.col("a.tile") == F.col("b.tile"))
        & (F.col("a.block") == F.col("b.block"))
        & (F.col("a.root") != F.col("b.root"))
        & once
        & _allowed(like)
    )
    return a.join(b, met).select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def near_copies(docs: DataFrame, like: Likeness | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest ``doc_id`` that links lead to from each document.

    Documents without words, or with a null text, have no shingles and are
    linked with nothing.  Repeated rows are linked like any equal texts.
    """
    like = like or Likeness()
    sets = stored(shingle_sets(docs, like), "shingle-sets")
    pairs = stored(hub_pairs(docs, like), "hub-pairs")
    nodes = pairs.select(F.explode(F.array("hub", "node")).alias("node")).distinct()
    candidates = stored(_candidate_sets(docs, nodes, like), "candidate-sets")
    by_node = candidates.select("node", "key")
    named = pairs.join(by_node.withColumnRenamed("key", "right"), "node").drop("node")
    named = stored(named.join(by_node.select(F.col("node").alias("hub"), F.col("key").alias("left")), "hub").drop("hub"), "named-pairs")
    members = stored(_tile_members(candidates, like), "tile-members")
    # Each set meets one hub first, then only such other hubs as are not in its group yet, and last all that remain.
    first = named.groupBy(F.col("right").alias("b")).agg(F.min("left").alias("a"))
    links = stored(_linked(first, candidates, like), "links")
    others = _other_hubs(named, _grouped(members, links), like)
    links = stored(links.union(_linked(others, candidates, like)), "links")
    rest = _open_pairs(_grouped(members, links), like)
    roots = connected(links.union(_linked(rest, candidates, like)))
    return _components(sets, roots)


def _components(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Name each group of linked sets by its smallest document."""
    some = sets.where(F.col("n_shingles") > 0)
    rooted = some.join(roots.withColumnRenamed("node", "key"), "key", "left").select("doc_id", "n_shingles", F.coalesce("root", "key").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("doc_id", "n_shingles", "component_id")
    return named.union(sets.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame, like: Likeness | None = None) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest ``doc_id``."""
    groups = near_copies(docs, like)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]), "left_semi")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return near_copies(documents(spark, sf_dir), Likeness(width=3, percent=90))
