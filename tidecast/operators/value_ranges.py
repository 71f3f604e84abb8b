"""Distribution functions compared range by range.

Every column's values are split into ranges, and one task compares all groups
with the baseline inside one range.  It knows how many values lie below its
range, so the ranges' areas add up to the exact area between two distribution
functions.  Values travel once, as sorted arrays of distinct values and counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.workers import ensure_importable

COL = "column_name"
#: Rows that a task sorts at once before it hands them on.
ROWS_AT_ONCE = 250_000
CHUNKS = f"{COL} string, bucket int, frozen boolean, groups array<bigint>, vals array<double>, counts array<bigint>"
COUNTS = f"{COL} string, bucket int, frozen boolean, grp bigint, cnt bigint"
PARTS = f"{COL} string, grp bigint, n bigint, m bigint, distance double, statistic double"

Series = tuple[str, np.ndarray, np.ndarray]


def _series(batches: Iterator[pa.RecordBatch], columns: list[str] | None) -> Iterator[list[Series]]:
    """(column, groups, values) of many rows at a time, without null and NaN.  The
    first field holds the group; then come the columns, or names and values."""
    def split(table: pa.Table) -> list[Series]:
        groups = table.column(0).to_numpy()
        if columns is not None:
            found = [(c, groups, table.column(k).to_numpy()) for k, c in enumerate(columns, 1)]
        else:
            names, values = table.column(1).to_numpy(), table.column(2).to_numpy()
            found = [(c, groups[names == c], values[names == c]) for c in sorted(set(names))]
        return [(c, g[~np.isnan(v)], v[~np.isnan(v)]) for c, g, v in ((c, g, v.astype(float)) for c, g, v in found)]

    held, n_rows = [], 0
    for batch in batches:
        held.append(batch)
        n_rows += batch.num_rows
        if n_rows >= ROWS_AT_ONCE:
            yield split(pa.Table.from_batches(held))
            held, n_rows = [], 0
    if n_rows:
        yield split(pa.Table.from_batches(held))


def _counted(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, value) pairs in order, with their counts."""
    order = np.lexsort((values, groups))
    g, v = groups[order], values[order]
    starts = np.flatnonzero(np.r_[True, (g[1:] != g[:-1]) | (v[1:] != v[:-1])]) if len(v) else np.zeros(0, int)
    return g[starts], v[starts], np.diff(np.r_[starts, len(v)])


def _key_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts.  Keys that lie close together, as
    those of dates do, are counted without sorting."""
    least, most = int(keys.min()), int(keys.max())
    if most - least > 4 * len(keys):
        return np.unique(keys, return_counts=True)
    counts = np.bincount(keys - least)
    found = np.flatnonzero(counts)
    return found + least, counts[found]


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), pa.array(np.concatenate(arrays), kind))


def _rows(df: DataFrame, columns: list[str] | None, group: str | None) -> DataFrame:
    """Group numbers first, then the columns or (column name, value)."""
    number = F.lit(0) if group is None else F.unix_date(group) if df.schema[group].dataType.typeName() == "date" else F.col(group)
    values = [F.col(COL), F.col("value")] if columns is None else [F.col(c).cast("double").alias(c) for c in columns]
    return df.select(number.cast("bigint").alias("_group"), *values)


def _by_range(df: DataFrame, columns: list[str] | None, group: str | None, bounds: dict[str, np.ndarray],
              frozen: bool, only_counts: bool) -> DataFrame:
    """Sorted chunks of values per column and range, or just their counts."""
    ensure_importable(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series in _series(batches, columns):
            for name, groups, values in series:
                if not len(values):
                    continue
                bucket = np.searchsorted(bounds.get(name, np.zeros(0)), values, "left")
                if only_counts:
                    n_buckets = int(bucket.max()) + 1
                    keys, cnt = _key_counts(groups * n_buckets + bucket)
                    yield pa.record_batch([pa.array([name] * len(keys)), pa.array(keys % n_buckets, pa.int32()),
                                           pa.array([frozen] * len(keys)), pa.array(keys // n_buckets), pa.array(cnt)],
                                          [COL, "bucket", "frozen", "grp", "cnt"])
                    continue
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                parts = [_counted(groups[rows], values[rows]) for rows in np.split(order, cuts)]
                own = bucket[order[np.r_[0, cuts]]]
                yield pa.record_batch([
                    pa.array([name] * len(parts)), pa.array(own, pa.int32()), pa.array([frozen] * len(parts)),
                    _lists([g[:0] if frozen else g for g, _, _ in parts], pa.int64()),
                    _lists([v for _, v, _ in parts], pa.float64()), _lists([c for _, _, c in parts], pa.int64()),
                ], [COL, "bucket", "frozen", "groups", "vals", "counts"])

    return _rows(df, columns, group).mapInArrow(run, COUNTS if only_counts else CHUNKS)


def _below(counts: DataFrame, n_buckets: int) -> DataFrame:
    """For each column and range, every group's count below the range and in all,
    in the form of chunks: ``vals`` is empty, ``counts`` holds pairs."""
    keys = ["frozen", COL, "grp"]
    summed = counts.groupBy(*keys, "bucket").agg(F.sum("cnt").alias("cnt"))
    # Gathered per group rather than joined with itself, so that the tables are counted once.
    held = summed.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("bucket", "cnt"))).alias("held"), F.sum("cnt").alias("total"))
    every = held.select(*keys, "total", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(n_buckets - 1)), lambda b: F.coalesce(F.try_element_at("held", b), F.lit(0)))).alias("bucket", "cnt"))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    below = every.select(*keys, "bucket", "total", F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("below"))
    rows = below.groupBy(COL, "bucket", "frozen").agg(F.collect_list(F.struct("grp", "below", "total")).alias("rows"))
    return rows.select(COL, "bucket", "frozen", F.col("rows.grp").alias("groups"), F.lit(None).cast("array<double>").alias("vals"),
                       F.flatten(F.transform("rows", lambda r: F.array(r["below"], r["total"]))).alias("counts"))


def _compare(base: tuple[np.ndarray, np.ndarray], n_below: int, n: int, current: tuple[np.ndarray, np.ndarray, np.ndarray],
             groups: np.ndarray, m_below: np.ndarray, m: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Per group, the area and the largest gap between its distribution function
    and the baseline's from ``low`` to ``high``."""
    order = np.argsort(base[0], kind="stable")
    v, c = base[0][order], base[1][order]
    up_to = n_below + np.r_[0, np.cumsum(c)]
    moments = np.r_[0.0, np.cumsum((v - low) * c)]

    def integral(x: np.ndarray) -> np.ndarray:
        k = np.searchsorted(v, x, "right")
        return ((x - low) * up_to[k] - moments[k]) / n

    # Each group starts at the range's low end and steps up at its own values.
    g = np.r_[np.arange(len(groups)), np.searchsorted(groups, current[0])]
    x, step = np.r_[np.full(len(groups), low), current[1]], np.r_[m_below, current[2]]
    order = np.lexsort((x, g))
    g, a, step = g[order], x[order], step[order]
    starts = np.searchsorted(g, np.arange(len(groups)))
    sums = np.cumsum(step)
    reached = sums - (sums[starts] - step[starts])[g]
    b = np.r_[a[1:], high]
    b[np.r_[starts[1:], len(a)] - 1] = high
    level = reached / m[g]
    # The baseline's function passes the level at one value, of this rank.
    rank = -(-reached * n // m[g])
    at = np.searchsorted(up_to, rank, "left")
    passes = np.where(at == 0, low, np.r_[low, v, high][np.minimum(at, len(v) + 1)])
    s = np.clip(passes, a, b)
    i_a, i_s, i_b = integral(a), integral(s), integral(b)
    area = level * (s - a) - (i_s - i_a) + (i_b - i_s) - level * (b - s)
    gap = np.maximum(np.abs(level - up_to[np.searchsorted(v, a, "right")] / n), np.abs(level - up_to[np.searchsorted(v, b, "left")] / n))
    return np.add.reduceat(area, starts), np.maximum.reduceat(np.where(b > a, gap, 0.0), starts)


def compare_by_range(base: DataFrame, current: DataFrame, group: str | None, bounds: dict[str, np.ndarray],
                     columns: list[str] | None = None) -> DataFrame:
    """Per (group, column): n, m, the area between the group's and the baseline's
    distribution functions, and their largest gap.

    Both tables hold ``columns``, or (column_name, value) rows.  A group is a date or a
    whole number; ``bounds`` gives the inner ends of each column's ranges."""
    n_buckets = 1 + max(map(len, bounds.values()), default=0)
    sides = [(base, None, True), (current, group, False)]
    counts, chunks = ([_by_range(df, columns, g, bounds, frozen, only) for df, g, frozen in sides] for only in (True, False))
    rows = chunks[0].unionByName(chunks[1]).unionByName(_below(counts[0].unionByName(counts[1]), n_buckets))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        name, bucket = key[0].as_py(), key[1].as_py()
        held = {}
        for frozen in (True, False):
            side = table.filter(pc.equal(table["frozen"], frozen))
            is_total = pc.is_null(side["vals"])
            flat = lambda part, c: np.concatenate([np.zeros(0, float if c == "vals" else int), *(x.flatten().to_numpy() for x in part[c].chunks)])
            totals, values = side.filter(is_total), side.filter(pc.invert(is_total))
            held[frozen] = flat(totals, "groups"), flat(totals, "counts").reshape(-1, 2), *(flat(values, c) for c in ("groups", "vals", "counts"))
        (_, n, _, *known), (groups, m, *own) = held[True], held[False]
        if not len(n) or not len(groups):
            return pa.table([pa.array([], t) for t in (pa.string(), *[pa.int64()] * 3, *[pa.float64()] * 2)], [COL, "grp", "n", "m", "distance", "statistic"])
        ends = bounds.get(name, np.zeros(0))
        both = np.r_[known[0], own[1]]
        low = ends[bucket - 1] if 0 < bucket <= len(ends) else both.min() if len(both) else 0.0
        high = ends[bucket] if bucket < len(ends) and len(both) + bucket else both.max() if len(both) else low
        order = np.argsort(groups)
        groups, m = groups[order], m[order]
        area, gap = _compare(known, int(n[0, 0]), int(n[0, 1]), own, groups, m[:, 0], m[:, 1], low, high)
        return pa.table([pa.array([name] * len(groups)), pa.array(groups), pa.array(np.full(len(groups), n[0, 1])), pa.array(m[:, 1]),
                         pa.array(area), pa.array(gap)], [COL, "grp", "n", "m", "distance", "statistic"])

    parts = rows.groupBy(COL, "bucket").applyInArrow(run, PARTS)
    kind = None if group is None else current.schema[group].dataType
    named = [] if kind is None else [(F.date_from_unix_date(F.col("grp").cast("int")) if kind.typeName() == "date" else F.col("grp").cast(kind)).alias(group)]
    return parts.groupBy(*named, COL).agg(
        F.first("n").alias("n"), F.first("m").alias("m"), F.sum("distance").alias("distance"), F.max("statistic").alias("statistic"))


def distinct_values(df: DataFrame, columns: list[str], pieces: int, up_to: int | None = None) -> DataFrame:
    """Per column, the number of distinct values that aren't null or NaN.  A value's
    own bits deal it to one of ``pieces`` tasks a column.

    With ``up_to``, counting ends there: no more than that many values of a column
    leave a task, which is enough to tell smaller numbers exactly."""
    ensure_importable(df.sparkSession)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series in _series(batches, columns):
            for name, _, values in series:
                if up_to is not None and len(some := np.unique(values[:1000])) >= up_to:
                    values = some
                values = np.unique(values)[:up_to] + 0.0
                mixed = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                piece = (mixed >> np.uint64(33)) % np.uint64(pieces)
                parts = [(k, values[piece == k]) for k in np.unique(piece)]
                if parts:
                    yield pa.record_batch([pa.array([name] * len(parts)), pa.array([int(k) for k, _ in parts], pa.int32()),
                                           _lists([v for _, v in parts], pa.float64())], [COL, "piece", "vals"])

    def count(key: tuple, table: pa.Table) -> pa.Table:
        values = np.concatenate([x.flatten().to_numpy() for x in table["vals"].chunks])
        return pa.table([pa.array([key[0].as_py()]), pa.array([len(np.unique(values))])], [COL, "distinct_values"])

    dealt = _rows(df, columns, None).mapInArrow(deal, f"{COL} string, piece int, vals array<double>")
    counted = dealt.groupBy(COL, "piece").applyInArrow(count, f"{COL} string, distinct_values bigint")
    total = F.sum("distinct_values")
    return counted.groupBy(COL).agg((total if up_to is None else F.least(total, F.lit(up_to))).alias("distinct_values"))


def summaries(df: DataFrame, ranges: int, columns: list[str] | None = None) -> DataFrame:
    """Per column: n, total and population std of its values, and ``bounds``, the
    inner ends of that many ranges with about equally many values.

    The table holds ``columns``, or (column_name, value) rows.  Sorted values of many
    rows at a time give evenly spaced ones, which stand for the others when the
    ranges are cut; results don't depend on where that is."""
    ensure_importable(df.sparkSession)
    n_points = max(1000, 4 * ranges)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series in _series(batches, columns):
            for name, _, values in series:
                if len(values):
                    own = np.sort(values)[np.linspace(0, len(values) - 1, min(n_points, len(values))).astype(int)] if ranges > 1 else values[:0]
                    mean = values.mean()
                    yield pa.record_batch([pa.array([name]), pa.array([len(values)]), pa.array([mean]), pa.array([((values - mean) ** 2).sum()]),
                                           _lists([own], pa.float64())], [COL, "n", "mean", "squares", "points"])

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        n, mean, squares = (table[c].to_numpy() for c in ("n", "mean", "squares"))
        whole = (n * mean).sum() / n.sum()
        std = np.sqrt((squares.sum() + (n * (mean - whole) ** 2).sum()) / n.sum())
        parts = [x.values.to_numpy() for x in table["points"]]
        points, weights = np.concatenate(parts), np.repeat(n / np.maximum(1, [*map(len, parts)]), [*map(len, parts)])
        order = np.argsort(points)
        places = np.searchsorted(np.cumsum(weights[order]), n.sum() * np.arange(1, ranges) / ranges)
        bounds = points[order][np.minimum(places, len(points) - 1)]
        return pa.table([pa.array([key[0].as_py()]), pa.array([n.sum()]), pa.array([(n * mean).sum()]), pa.array([std]), _lists([bounds], pa.float64())],
                        [COL, "n", "total", "std", "bounds"])

    parts = _rows(df, columns, None).mapInArrow(summarize, f"{COL} string, n bigint, mean double, squares double, points array<double>")
    return parts.groupBy(COL).applyInArrow(merge, f"{COL} string, n bigint, total double, std double, bounds array<double>")


def binned_counts(base: DataFrame, current: DataFrame, columns: list[str], scale: dict[str, tuple[float, float]]) -> DataFrame:
    """Partial counts and sums per column and bin of the values centred and scaled by
    (mean, spread): ``b`` and ``zb`` of the baseline's, ``c`` and ``zc`` of the current
    ones, with the least and largest value.  Columns without a scale are left out."""
    ensure_importable(base.sparkSession)

    def count(frozen: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series in _series(batches, columns):
            for name, _, values in series:
                if name not in scale or not len(values):
                    continue
                mean, spread = scale[name]
                z = np.sort((values - mean) / spread)
                places = np.floor(np.sign(z) * np.log1p(np.abs(z) * 100) * 500).astype(np.int64)
                starts = np.flatnonzero(np.diff(places, prepend=places[0] - 1))
                ends = np.r_[starts[1:], len(z)]
                own, none = [ends - starts, np.add.reduceat(z, starts)], [np.zeros(len(starts), np.int64), np.zeros(len(starts))]
                (b, zb), (c, zc) = (own, none) if frozen else (none, own)
                yield pa.record_batch([pa.array([name] * len(starts)), *map(pa.array, (places[starts], b, c, zb, zc, z[starts], z[ends - 1]))],
                                      [COL, "bin", "b", "c", "zb", "zc", "low", "high"])

    kinds = f"{COL} string, bin long, b long, c long, zb double, zc double, low double, high double"
    sides = [_rows(df, columns, None).mapInArrow(partial(count, frozen), kinds) for df, frozen in ((base, True), (current, False))]
    return sides[0].unionByName(sides[1])
