"""Remove lines that many documents share.

Two bitmaps work as Bloom filters: a bit of the first is set when a line hash
meets it once, of the second when it is met twice.  Partitions fill their own
pair and the pairs merge slice by slice, so no line leaves its task for this.
Only lines that the second filter holds may repeat; just their 128-bit keys are
shuffled, counted exactly, and turned into the lines each document loses.  A
false alarm of the filter costs a shuffled key and never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.scratch import Scratch, read

SLICE_BITS = 1 << 18
MAX_FILTER_BITS = 1 << 28
BITS_PER_DOCUMENT = 128
COMMON_KEYS = 1024
SUSPECT = "doc_id {id}, text_key long, hi long, lo long, lines array<int>"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: ASCII white space at both ends and the case
    of A-Z don't count.  ``bytes`` methods treat exactly those characters."""
    return line.strip().lower()


def _keys(text: str | None, min_chars: int) -> dict[bytes, list[int]]:
    """128-bit digest of each key of a text, with the numbers of its lines."""
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate((text or "").encode().split(b"\n")):
        key = line_key(line)
        if key and (min_chars <= 1 or len(key.decode()) >= min_chars):
            found.setdefault(xxhash.xxh3_128_digest(key), []).append(number)
    return found


def _bits(digests: np.ndarray, bits: int) -> np.ndarray:
    """The two filter positions of each digest."""
    return (digests & np.uint64(bits - 1)).astype(np.int64)


def _fill(bits: int, min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.zeros(0, np.int64)]
        for batch in batches:
            found = b"".join(d for text in batch.column("text") for d in _keys(text.as_py(), min_chars))
            parts.append(_bits(np.frombuffer(found, "<u8"), bits))
        at = np.sort(np.concatenate(parts))
        again = at[1:][at[1:] == at[:-1]]
        edges = np.arange(0, bits + 1, SLICE_BITS)
        cuts, cuts_again = np.searchsorted(at, edges), np.searchsorted(again, edges)
        for k in np.flatnonzero(np.diff(cuts)):
            packed = []
            for held in (at[cuts[k]:cuts[k + 1]], again[cuts_again[k]:cuts_again[k + 1]]):
                part = np.zeros(SLICE_BITS, bool)
                part[held - edges[k]] = True
                packed.append(pa.array([np.packbits(part).tobytes()], pa.binary()))
            yield pa.record_batch([pa.array([k], pa.int32()), *packed], ["slice", "once", "twice"])
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite filter slices of the same number; seen once in two parts is twice."""
    held: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for k, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
            once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
            if k in held:
                had = held[k]
                held[k] = [had[0] | once, had[1] | twice | (had[0] & once)]
            else:
                held[k] = [once, twice]
    for k, (_, twice) in held.items():
        yield pa.record_batch([pa.array([k], pa.int32()), pa.array([twice.tobytes()], pa.binary())], ["slice", "twice"])


def repeat_filter(docs: DataFrame, bits: int, min_chars: int) -> np.ndarray:
    """Packed bits that lines of two or more documents hold; at most
    MAX_FILTER_BITS / 8 bytes, whatever the input."""
    parts = docs.select("text").mapInArrow(_fill(bits, min_chars), "slice int, once binary, twice binary")
    merged = parts.repartition(max(1, min(64, bits // SLICE_BITS)), "slice").mapInArrow(_merge, "slice int, twice binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in merged.collect():
        out[row.slice * SLICE_BITS // 8:(row.slice + 1) * SLICE_BITS // 8] = np.frombuffer(row.twice, np.uint8)
    return out


def _suspects(shared, bits: int, min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared.value
        for batch in batches:
            rows, digests, lines = [], [], []
            for row, text in enumerate(batch.column("text")):
                for digest, numbers in _keys(text.as_py(), min_chars).items():
                    rows.append(row)
                    digests.append(digest)
                    lines.append(numbers)
            halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
            hit = np.ones(len(rows), bool)
            for half in halves.T:
                at = _bits(half, bits)
                hit &= (twice[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
            at = np.flatnonzero(hit)
            picked = pa.array(np.asarray(rows, np.int64)[at])
            signed = halves.view(np.int64)
            yield pa.record_batch([batch.column("doc_id").take(picked), batch.column("text_key").take(picked),
                                   pa.array(signed[at, 0]), pa.array(signed[at, 1]),
                                   pa.array([lines[i] for i in at], pa.list_(pa.int32()))],
                                  ["doc_id", "text_key", "hi", "lo", "lines"])
    return run


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines whose key is found in ``min_docs`` documents.

    Takes ``doc_id`` and ``text``; all other columns pass through.  Adds
    ``n_lines`` (before dropping) and ``n_dropped``, which replace input
    columns of these names.  A null text counts as one empty line and comes
    back empty.  Rows with the same doc_id count as one document.  Keys
    shorter than ``min_chars`` code points stay, blank lines always.  With
    ``keep_first`` the line of the smallest doc_id stays; rows of that
    document with equal texts keep it alike.  An empty table stays empty.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "line-dedup")
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bits = min(MAX_FILTER_BITS, max(SLICE_BITS, 1 << (BITS_PER_DOCUMENT * docs.count()).bit_length()))
    shared = spark.sparkContext.broadcast(repeat_filter(keyed, bits, min_chars))
    kind = docs.schema["doc_id"].dataType.simpleString()
    suspects = scratch.save(keyed.withColumn("text_key", F.xxhash64("text"))
                            .mapInArrow(_suspects(shared, bits, min_chars), SUSPECT.format(id=kind)), "suspects")
    per_doc = suspects.groupBy("hi", "lo", "doc_id").agg(F.min(F.struct("text_key", F.element_at("lines", 1).alias("line"))).alias("at"))
    repeated = scratch.save(per_doc.groupBy("hi", "lo").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at")).alias("first")).filter(F.col("n") >= min_docs), "repeated")
    # Lines so common that they would fill a task stay where they are; by their share of the suspects there are at most COMMON_KEYS.
    is_common = F.col("n") * COMMON_KEYS >= suspects.count()
    common = F.broadcast(repeated.filter(is_common))
    others = suspects.join(common, ["hi", "lo"], "left_anti").join(repeated.filter(~is_common), ["hi", "lo"])
    lost = suspects.join(common, ["hi", "lo"]).unionByName(others)
    if keep_first:
        is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.at.text_key"))
        lost = lost.withColumn("lines", F.when(is_first, F.slice("lines", 2, F.size("lines"))).otherwise(F.col("lines")))
    drops = lost.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.array_distinct(F.flatten(F.collect_list("lines"))).alias("_drop"))
    # Columns are taken from their table, as ``docs`` may have some of these names.
    text, drop = F.coalesce(docs["text"], F.lit("")), drops["_drop"]
    joined = docs.join(drops.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(drops["_id"]) & (F.xxhash64(text) == drops["_key"]), "left")
    lines = F.split(text, "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(drop, i)), "\n")
    return joined.withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.size(drop), F.lit(0)).cast("long"),
        "text": F.when(drop.isNull(), text).otherwise(kept),
    }).drop(drops["_id"], drops["_key"], drop)


def shared_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document after lines found in ten documents are gone."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
