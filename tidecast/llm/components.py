"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.scratch import Scratch

CHUNK_EDGES = 1 << 19


def star_edges(edges: np.ndarray) -> np.ndarray:
    """Edges from each end to the smallest id it is connected with; ``edges``
    and the result are two rows of ids."""
    ids, ends = np.unique(edges, return_inverse=True)
    a, b = ends.reshape(2, -1)
    low = np.arange(len(ids))
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (before == low).all():
            break
    own = low != np.arange(len(ids))
    return np.stack([ids[own], ids[low[own]]])


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each bounded chunk by stars around its smallest ids."""
    def stars(parts: list[np.ndarray]) -> pa.RecordBatch:
        a, b = star_edges(np.concatenate(parts, axis=1))
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    held, size = [], 0
    for batch in batches:
        held.append(np.stack([c.to_numpy() for c in batch.columns]))
        size += batch.num_rows
        if size >= CHUNK_EDGES:
            yield stars(held)
            held, size = [], 0
    if size:
        yield stars(held)


def _settled(edges: DataFrame) -> bool:
    """Whether every id with an edge to a smaller one has just that edge, and none leads to it."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 and up > 0").isEmpty()


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(id, component): the smallest id reachable from each end of ``edges``.

    ``edges`` has two long columns ``a`` and ``b`` in any order.  Each round
    links every larger neighbour of an id, then the id itself, to the smallest
    one near it, until only stars around smallest ids are left; the number of
    rounds grows with the logarithm of the longest path.  Ids without an edge
    are not returned.
    """
    edges, step = scratch.save(edges.filter("a != b").mapInArrow(_forest, "a long, b long"), f"{name}-0"), 0
    while not _settled(edges):
        step += 1
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            low.filter("m < a").select("a", F.col("m").alias("b"))).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").union(
            low.select("a", F.col("m").alias("b"))).distinct()
        edges = scratch.save(small, f"{name}-{step}")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
