"""Near-duplicate documents by MinHash with odd sketches.

Documents are compared as sets of word shingles.  Exact copies of a set count
as one.  MinHash samples are cut into bands; sets that agree on a band are
candidates.  The samples are also folded into a small parity bitmap, whose
exclusive-or population count tells high similarities apart precisely, so only
promising pairs are compared on their full sets.

A bucket of m sets is not turned into its m * m pairs.  First every set meets
the smallest one of each of its buckets.  Buckets that still hold several
components are then cut into tiles of bounded size.  Tasks name the sets of a
tile whose sketches promise a link between components, and compare those on
their full shingles where they lie; only links that join two components leave
the task, fewer than the tile has sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.scratch import Scratch, read
from tidecast.llm.textbytes import BASE, U64, batches_of_words, mix

BANDS, ROWS = 24, 4
SKETCH_BITS = 512
MARGIN = 0.2            # over four standard deviations of the sketch's estimate
TILE_SETS = 2048        # sets of one bucket that are compared at once,
TILE_SHINGLES = 1 << 22  # and about how many shingles they hold together
TILED = "key long, band int, part long, id long, comp long, n_shingles long, bands array<long>, sketch binary"
TILED_ARROW = pa.schema([("key", pa.int64()), ("band", pa.int32()), ("part", pa.int64()), ("id", pa.int64()), ("comp", pa.int64()),
                         ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])
SAMPLES = mix(np.arange(1, BANDS * ROWS + 1, dtype=U64)) | U64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for row, end, found in batches_of_words(texts):
        h, first = found.hashes, found.first
        joined = np.zeros(len(h), U64)
        for k in range(width):
            joined[:len(h) - k] = joined[:len(h) - k] * U64(BASE) + h[k:]
        joined = mix(joined)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(joined[a:b - width + 1])
            elif b > a:
                whole = U64(b - a)
                for x in h[a:b]:
                    whole = mix(np.array([whole * U64(BASE) + x]))[0]
                yield np.array([whole], U64)
            else:
                yield np.zeros(0, U64)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        numbers = np.arange(len(SAMPLES), dtype=U64)
        for batch in batches:
            size, prints, bands, sketches = [], [], [], []
            for s in shingle_sets(batch.column("text"), width):
                size.append(len(s))
                if not len(s):
                    prints.append(None), bands.append(None), sketches.append(None)
                    continue
                prints.append(int(mix(np.array([mix(s ^ U64(BASE)).sum() ^ U64(len(s))]))[0].astype(np.int64)))
                low = np.full(len(SAMPLES), ~U64(0))
                for k in range(0, len(s), 256):
                    np.minimum(low, (s[k:k + 256, None] * SAMPLES).min(axis=0), out=low)
                low = mix(low + numbers)
                keys = np.zeros(BANDS, U64)
                for column in low.reshape(BANDS, ROWS).T:
                    keys = mix(keys * U64(BASE) + column)
                bands.append(keys.astype(np.int64))
                odd = np.bincount((low % U64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).tobytes())
            yield pa.record_batch([batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(prints, pa.int64()),
                                   pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                                  ["doc_id", "n_shingles", "print", "bands", "sketch"])
    return run


def similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of two odd sketches from the bits in which they differ."""
    share = np.minimum(2 * differing_bits / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS * np.log1p(-share) / (4 * len(SAMPLES))


def _tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each tile; texts, where there are any, become their shingle sets."""
    def rows():
        for batch in batches:
            names = [name for name in batch.schema.names if name != "text"]
            sets = shingle_sets(batch.column("text"), width) if "text" in batch.schema.names else [None] * batch.num_rows
            for shingles, row in zip(sets, batch.select(names).to_pylist()):
                yield row | {"set": shingles}
    return ((key, list(held)) for key, held in groupby(rows(), lambda row: row["key"]))


class Tile:
    """Sets of one bucket, and which of their pairs may link two components."""

    def __init__(self, rows: list[dict], percent: int) -> None:
        self.ids, self.comps, self.sizes, self.parts = (
            np.array([row[name] for row in rows], np.int64) for name in ("id", "comp", "n_shingles", "part"))
        self.bits = np.frombuffer(b"".join(row["sketch"] for row in rows), U64).reshape(len(rows), -1)
        # Sets that share an earlier band meet in that band's bucket.
        self.earlier = np.array([row["bands"][:rows[0]["band"]] for row in rows], np.int64).reshape(len(rows), -1)
        self.across = (self.parts != self.parts[0]).any()  # parts meet themselves in a tile of their own
        self.percent = percent

    def partners(self, k: int) -> np.ndarray:
        """Later sets that the k-th may be linked with, outside its component."""
        sizes = self.sizes[k + 1:]
        good = (self.comps[k + 1:] != self.comps[k]) & (
            100 * np.minimum(sizes, self.sizes[k]) >= self.percent * np.maximum(sizes, self.sizes[k]))
        if self.across:
            good &= self.parts[k + 1:] != self.parts[k]
        at = k + 1 + np.flatnonzero(good)
        at = at[similarity(np.bitwise_count(self.bits[at] ^ self.bits[k]).sum(axis=1)) >= self.percent / 100 - MARGIN]
        return at[~(self.earlier[at] == self.earlier[k]).any(axis=1)]


def _promising(width: int, percent: int):
    """The sets of each tile that have a partner in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _tiles(batches, width):
            tile, wanted = Tile(rows, percent), np.zeros(len(rows), bool)
            for k in range(len(rows)):
                at = tile.partners(k)
                wanted[at] = True
                wanted[k] |= len(at) > 0
            yield pa.RecordBatch.from_pylist([rows[k] for k in np.flatnonzero(wanted)], TILED_ARROW)
    return run


def _joins(width: int, percent: int):
    """Links of each tile that join two components, confirmed on the full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        for _, rows in _tiles(batches, width):
            tile, links = Tile(rows, percent), []
            ends = np.cumsum([len(row["set"]) for row in rows])
            distinct, numbers = np.unique(np.concatenate([row.pop("set") for row in rows]), return_inverse=True)
            sets, own = np.split(numbers, ends[:-1]), np.zeros(len(distinct), bool)
            for k in range(len(rows)):
                own[sets[k]] = True
                for j in tile.partners(k):
                    if tile.comps[j] != tile.comps[k]:
                        common = np.count_nonzero(own[sets[j]])
                        if 100 * common >= percent * (len(sets[k]) + len(sets[j]) - common):
                            links.append((tile.ids[k], tile.ids[j]))
                            tile.comps[tile.comps == tile.comps[j]] = tile.comps[k]
                own[sets[k]] = False
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _compare(width: int, percent: int):
    """Whether 100 * intersection >= percent * union holds for each pair of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        for batch in batches:
            linked = []
            for x, y in zip(shingle_sets(batch.column("x"), width), shingle_sets(batch.column("y"), width)):
                common = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])
    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Takes an integer ``doc_id`` and ``text``.  Documents are linked when their
    sets of ``width``-word shingles have ``percent`` per cent of their union in
    common; a component is what links connect, named by its smallest doc_id,
    which is the one kept.  A text of fewer words is one shingle; one without
    words, or null, has none and is linked with nothing.  Rows that repeat a
    doc_id count as one document with the first text in order; a null doc_id
    stands alone.  A pair of exactly 75 per cent is found with a probability
    above 0.999, likelier the more alike it is, and surely if the sets are equal.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = scratch.save(texts.mapInArrow(
        _signatures(width), "doc_id long, n_shingles long, print long, bands array<long>, sketch binary"), "signatures")
    known = signed.filter("doc_id is not null and n_shingles > 0")
    same = known.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("id"))
    sets = scratch.save(known.join(same, ["print", "n_shingles"]).filter("doc_id = id")
                        .select("id", "n_shingles", "bands", "sketch").dropDuplicates(["id"]), "sets")

    # Only buckets with two sets or more go on.
    banded = sets.select("id", "n_shingles", F.posexplode("bands").alias("band", "key")).select(
        "id", "n_shingles", "band", F.xxhash64("band", "key").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("weight"), F.min("id").alias("hub")).filter("n > 1")
    members = scratch.save(banded.drop("n_shingles").join(shared, "key"), "members")
    involved = members.select(F.col("id").alias("doc_id")).distinct()
    bodies = scratch.save(texts.join(involved, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")), "texts")

    # First every set meets the smallest of its buckets: enough for most groups.
    pairs = members.filter("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    both = (pairs.join(bodies.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
            .join(bodies.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b").select("a", "b", "x", "y"))
    tested = scratch.save(both.mapInArrow(_compare(width, percent), "a long, b long, linked boolean"), "links")
    found = connected_components(tested.filter("linked").select("a", "b"), scratch, "merged")

    # Buckets that hold several components are compared tile by tile: each set goes to the tiles that pair its part with another.
    labelled = members.join(found, "id", "left").withColumn("comp", F.coalesce("component", "id"))
    open_keys = labelled.groupBy("key").agg(F.min("comp").alias("low"), F.max("comp").alias("high")).filter("low != high").select("key")
    parts = F.ceil(F.greatest(F.col("n") / (TILE_SETS // 2), F.col("weight") / (TILE_SHINGLES // 2)))
    tiled = (labelled.join(open_keys, "key").join(sets, "id").withColumn("part", F.pmod(F.xxhash64("id"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .withColumn("key", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
             .select("key", "band", "part", "id", "comp", "n_shingles", "bands", "sketch"))
    promising = scratch.save(tiled.repartition("key").sortWithinPartitions("key").mapInArrow(_promising(width, percent), TILED), "promising")
    whole = promising.join(bodies, promising.id == bodies.doc_id).drop("doc_id").repartition("key").sortWithinPartitions("key")
    joins = scratch.save(whole.mapInArrow(_joins(width, percent), "a long, b long"), "joins")
    if not joins.isEmpty():
        found = connected_components(joins.union(found.select("id", "component")), scratch, "joined")
    groups = same.join(found, "id", "left").select("print", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("print"))
    result = signed.withColumn("print", own).join(groups, ["print", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(read(spark, root, "documents"))
