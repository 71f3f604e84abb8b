"""Near-duplicate embeddings by sorted projection passes.

Each pass orders all vectors by the concatenated signs of its own random
projections, so vectors at a small angle tend to stand close together, and
compares every vector with those next to it by exact cosine.  The more vectors
there are, the more of them stand between the two of a pair, so the number of
passes grows with their count.  Verified pairs of
all passes are united to components.  All links of a vector lie inside its
component, so counting them there, block by block, is exact even where a dense
group is larger than any window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components, star_edges
from tidecast.llm.scratch import Scratch, read

TILE = 1024
FEWEST_PASSES = 16


def passes_needed(vectors: int, window: int, least: float, recall: float) -> int:
    """Passes that find a pair at cosine ``least`` with probability ``recall``.

    Each sign agrees with probability 1 - angle / pi.  Among evenly spread vectors
    a pair shares a window once its first log2(vectors / window) signs agree.
    """
    agree = 1 - math.acos(min(max(least, 0.0), 1.0)) / math.pi
    found = agree ** max(0.0, math.log2(max(vectors, 1) / window))
    return max(FEWEST_PASSES, math.ceil(math.log(1 - recall) / math.log1p(-min(found, 0.999))))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 in double precision; null for those without a direction."""
    for batch in batches:
        out = []
        for vector in batch.column("embedding").to_pylist():
            unit = None
            if vector and None not in vector:
                v = np.array(vector, np.float64)
                top = np.abs(v).max()
                if np.isfinite(top) and top > 0:
                    v /= top  # squares neither overflow nor vanish
                    unit = (v / np.sqrt(v @ v)).tobytes()
            out.append(unit)
        yield pa.record_batch([batch.column("vec_id"), pa.array(out, pa.binary())], ["id", "unit"])


def _keys(passes: int, seed: int):
    """One row per vector and pass, with 64 projection signs as the sort key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                some = batch.slice(row, 1000)
                units = [np.frombuffer(u) for u in some.column("unit").to_pylist()]
                for size in {len(u) for u in units}:
                    if size not in planes:
                        planes[size] = np.random.default_rng(seed).standard_normal((size, passes * 64))
                    at = np.flatnonzero([len(u) == size for u in units])
                    signs = np.packbits(np.stack([units[k] for k in at]) @ planes[size] > 0, axis=1)
                    for turn in range(passes):
                        keys = [size.to_bytes(4, "big") + signs[k, turn * 8:turn * 8 + 8].tobytes() for k in range(len(at))]
                        picked = some.take(pa.array(at))
                        yield pa.record_batch([pa.array(np.full(len(at), turn, np.int32)), pa.array(keys, pa.binary()),
                                               picked.column("id"), picked.column("unit")], ["turn", "key", "id", "unit"])
    return run


def _links(ids: np.ndarray, units: list[bytes], least: float) -> np.ndarray:
    """Stars that connect what a block's pairs of at least this cosine connect."""
    edges = [np.zeros((2, 0), np.int64)]
    sizes = np.array([len(u) for u in units])
    for size in set(sizes.tolist()):
        at = np.flatnonzero(sizes == size)
        m = np.frombuffer(b"".join([units[k] for k in at])).reshape(len(at), -1)
        a, b = np.nonzero(np.triu(m @ m.T >= least, 1))
        edges.append(np.stack([ids[at[a]], ids[at[b]]]))
    return star_edges(np.concatenate(edges, axis=1))


def _windows(window: int, least: float):
    """Links inside a sorted partition; its first and last rows also go out, for the seams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def seam(number, ids, units):
            return pa.record_batch([pa.array(ids, pa.int64()), pa.nulls(len(ids), pa.int64()),
                                    pa.array([number] * len(ids), pa.int32()), pa.array(units, pa.binary())], ["a", "b", "seam", "unit"])

        ids, units, head = [], [], True
        for batch in batches:
            ids += batch.column("id").to_pylist()
            units += batch.column("unit").to_pylist()
            if head and ids:
                yield seam(part, ids[:window], units[:window])
                head = False
            while len(ids) >= 2 * window:
                a, b = _links(np.array(ids[:2 * window]), units[:2 * window], least)
                yield pa.record_batch([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int32()), pa.nulls(len(a), pa.binary())],
                                      ["a", "b", "seam", "unit"])
                ids, units = ids[window:], units[window:]
        if ids:
            a, b = _links(np.array(ids), units, least)
            yield pa.record_batch([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int32()), pa.nulls(len(a), pa.binary())],
                                  ["a", "b", "seam", "unit"])
            yield seam(part + 1, ids[-window:], units[-window:])
    return run


def _grouped(key: str, columns: list[str], work):
    """Apply ``work`` to the rows of each run of equal ``key`` in a sorted partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for row in zip(batch.column(key).to_pylist(), *(batch.column(c).to_pylist() for c in columns)):
                if held and row[0] != now:
                    yield work(held)
                    held = []
                now = row[0]
                held.append(row[1:])
        if held:
            yield work(held)
    return run


def _seam_links(least: float):
    def work(rows):
        a, b = _links(np.array([r[0] for r in rows]), [r[1] for r in rows], least)
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
    return work


def _tile_counts(least: float):
    """For each row, the copies of its partners in a tile; parts of a tile only meet each other."""
    def work(rows):
        ids, units, copies, parts = (list(c) for c in zip(*rows))
        copies, parts = np.array(copies), np.array(parts)
        m = np.frombuffer(b"".join(units)).reshape(len(ids), -1)
        near = m @ m.T >= least
        if parts.min() != parts.max():
            near &= parts[:, None] != parts
        np.fill_diagonal(near, False)
        return pa.record_batch([pa.array(ids), pa.array(near @ copies)], ["id", "n"])
    return work


def embedding_groups(vectors: DataFrame, least: float = 0.9, recall: float = 0.99, window: int = 256, seed: int = 7) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Takes an integer ``vec_id`` and an array ``embedding``; other columns are
    not read.  Two vectors are linked when their cosine is at least ``least``.
    Among evenly spread vectors, a pair at just this cosine that nothing else
    connects is found with probability ``recall``, however many there are.
    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, nor do vectors of different lengths.  Equal directions
    count as one until the links are counted.  A null vec_id stands alone;
    rows that repeat a vec_id count as copies.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "embedding-dedup")
    rows = scratch.save(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(_units, "id long, unit binary"), "units")
    known = rows.filter("id is not null and unit is not null")
    distinct = scratch.save(known.groupBy("unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct")
    passes = passes_needed(distinct.count(), window, least, recall)
    ordered = (distinct.select("id", "unit").mapInArrow(_keys(passes, seed), "turn int, key binary, id long, unit binary")
               .repartitionByRange("turn", "key").sortWithinPartitions("turn", "key", "id"))
    compared = scratch.save(ordered.select("id", "unit").mapInArrow(_windows(window, least), "a long, b long, seam int, unit binary"), "compared")
    seams = (compared.filter("seam is not null").repartition("seam").sortWithinPartitions("seam")
             .mapInArrow(_grouped("seam", ["a", "unit"], _seam_links(least)), "a long, b long"))
    found = connected_components(compared.filter("seam is null").select("a", "b").union(seams), scratch)

    members = distinct.join(found, "id")
    sizes = found.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / (TILE // 2)).cast("int").alias("parts"))
    placed = members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    tiled = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.struct("component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).alias("tile"), "id", "unit", "copies", "part")
    tiled = tiled.withColumn("tile", F.concat_ws("/", "tile.component", "tile.i", "tile.j"))
    counts = (tiled.repartition("tile").sortWithinPartitions("tile")
              .mapInArrow(_grouped("tile", ["id", "unit", "copies", "part"], _tile_counts(least)), "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")))
    groups = (distinct.join(counts, "id", "left").join(found, "id", "left")
              .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    out = rows.withColumn("unit", F.when(F.col("id").isNotNull(), F.col("unit"))).join(groups, "unit", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding."""
    return embedding_groups(read(spark, root, "embeddings"))
