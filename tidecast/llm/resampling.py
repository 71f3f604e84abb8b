"""Draw documents that resemble a target corpus.

Words and word pairs fall into hashed buckets.  A bucket's gain is how much
likelier the target is to hold it than the documents are, and a document's
weight is the mean gain of its features.  Random noise that depends only on
doc_id turns the highest scores into a sample by importance.

A 256-byte table lower-cases A-Z and blanks every separator of a UTF-8 text, so
``bytes.split`` yields its words; the CRC of a word is the seed from which that
of the next longer n-gram goes on.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.scratch import Scratch, read

#: Digits, letters and all bytes of non-ASCII characters stay; anything else separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
PIECE_BYTES = 1 << 20


def feature_codes(text: str | None, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(words, CRCs of all runs of 1 to ``longest`` words), about a megabyte of text at a time."""
    data = (text or "").encode().translate(WORD_BYTES)
    at, before = 0, []
    while at < len(data):
        cut = data.find(b" ", at + PIECE_BYTES)
        cut = len(data) if cut < 0 else cut
        words, n_before = before + data[at:cut].split(), len(before)
        codes = list(map(crc32, words))
        found = codes[n_before:]
        for length in range(2, longest + 1):
            codes = list(map(crc32, words[length - 1:], map(crc32, repeat(b" "), codes)))
            found += codes[max(0, n_before - length + 1):]
        yield len(words) - n_before, np.array(found, np.int64)
        at, before = cut, words[len(words) - longest + 1:] if longest > 1 else []


def _count(buckets: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for _, codes in feature_codes(text.as_py(), longest):
                    counts.update((codes % buckets).tolist())
        yield pa.record_batch([pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())], ["bucket", "n"])
    return run


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> list[int]:
    """Features in each bucket over all texts; every partition adds up its own first."""
    found = texts.select("text").mapInArrow(_count(buckets, longest), "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    out = [0] * buckets
    for bucket, n in found.collect():
        out[bucket] = n
    return out


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    in_source, in_target = float(sum(source) + len(source)), float(sum(target) + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_source / ((s + 1) * in_target))) for s, t in zip(source, target)])


def _weigh(shared, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words = n_features = total = 0
                for n, codes in feature_codes(text.as_py(), longest):
                    n_words += n
                    n_features += len(codes)
                    total += int(gains[codes % len(gains)].sum())
                rows.append((n_words, n_features, total // n_features if n_features else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])
    return run


def resampling_ranks(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
                     buckets: int = 10_000, longest: int = 2, seed: int = 7) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document.

    Of the documents with ``least_words`` words, the ``percent`` with the highest
    scores are drawn: their ranks are 1, 2, 3..., all others' null.  Equal scores
    go by the smaller doc_id.  Takes doc_id and text of ``docs`` and text of
    ``target``; other columns are not read.  A null text has no words, and a text
    without words has the weight 0.  Rows that share a doc_id share their noise,
    and each is ranked.  An empty target counts as one that holds every bucket
    alike; an empty table of documents gives no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "resampling")
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(
        _weigh(gains, longest), f"doc_id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    scored = scratch.save(weighed.withColumn("score", F.col("weight") + noise), "scores")

    # Scores are whole numbers in a narrow range, so a small histogram of them
    # tells how many documents come before each score.
    able = F.col("n_words") >= least_words
    histogram = scored.filter(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = histogram.select(F.col("score").alias("_score"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("_before"))
    drawn = (scored.filter(able).count() * percent) // 100
    reached = scored.join(before.filter(F.col("_before") < drawn), able & (F.col("score") == F.col("_score")), "left")
    among_equals = F.row_number().over(Window.partitionBy("_score", F.when(F.col("_score").isNull(), F.col("doc_id"))).orderBy("doc_id"))
    rank = F.when(F.col("_before").isNotNull(), F.col("_before") + among_equals)
    return reached.withColumn("rank", rank).select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def drawn_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id was drawn."""
    drawn = ranks.filter(F.col("rank").isNotNull()).select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"]), "left_semi")


def resampling_job(spark: SparkSession, root: str) -> DataFrame:
    """Weight, score and rank of every document, towards the benchmark texts."""
    ranks = resampling_ranks(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
