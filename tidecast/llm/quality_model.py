"""Quality scores of documents from random-indexing word vectors.

Every word adds a sparse random vector of its own to the vectors of its
neighbours; summed over the corpus, words that keep the same company get
similar vectors.  A document is the mean of its words' vectors, beside the mean
of random vectors for the words' shapes (case, symbols, length, repetition).
A two-layer network over these means is fitted on labelled rows, and its
probabilities are calibrated by a temperature on rows it hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.scratch import Scratch, read
from tidecast.llm.sums import as_slices, summed
from tidecast.llm.textbytes import SPACE, U64, UPPER, Words, batches_of_words, mix

BUCKETS = 1 << 14
WIDTH = 32
SLICE = 1 << 10
SHAPES = 1024
PAIRS_AT_ONCE = 1 << 20
MAX_LABELLED = 20_000
LETTER = UPPER.copy()
LETTER[97:123] = True
LETTER[128:] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
SYMBOL = ~(LETTER | DIGIT | SPACE)
SYMBOL[[39, 44, 45, 46]] = False  # apostrophe, comma, hyphen, full stop
SHAPE_VECTORS = np.random.default_rng(11).choice([-1.0, 1.0], (SHAPES, WIDTH))


def _inside(found: Words) -> np.ndarray:
    """Whether each word but the first has its left neighbour in the same text."""
    same = np.ones(max(0, len(found.hashes) - 1), bool)
    edges = found.first[1:-1]
    same[edges[(edges > 0) & (edges < len(found.hashes))] - 1] = False
    return same


def _company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of neighbours' random vectors for every word bucket of a partition."""
    sums = np.zeros(BUCKETS * WIDTH)

    def add(mine: list[np.ndarray], theirs: list[np.ndarray]) -> None:
        at = (np.concatenate(mine) % U64(BUCKETS)).astype(np.int64) * WIDTH
        other = np.concatenate(theirs)
        for shift in (20, 40):
            spot = (other >> U64(shift) & U64(WIDTH - 1)).astype(np.int64)
            sign = 1.0 - 2.0 * (other >> U64(shift + 10) & U64(1)).astype(np.float64)
            np.add(sums, np.bincount(at + spot, sign, BUCKETS * WIDTH), out=sums)

    mine, theirs = [], []
    for batch in batches:
        for _, _, found in batches_of_words(batch.column("text")):
            same, h = _inside(found), found.hashes
            mine += [h[1:][same], h[:-1][same]]
            theirs += [h[:-1][same], h[1:][same]]
            if sum(map(len, mine)) >= PAIRS_AT_ONCE:
                add(mine, theirs)
                mine, theirs = [], []
    if mine:
        add(mine, theirs)
    yield from as_slices(sums, SLICE * WIDTH)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One unit vector per word bucket, learned from all texts: 2 MB whatever the corpus."""
    parts = docs.select("text").mapInArrow(_company, "slice int, sums binary")
    out = summed(parts, BUCKETS * WIDTH, SLICE * WIDTH).reshape(BUCKETS, WIDTH)
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def shapes(found: Words) -> np.ndarray:
    """A small number for how each word looks and whether it was just said."""
    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[found.data])])
        n = sums[found.end] - sums[found.start]
        return np.where(n == 0, 0, np.where(n == 1, 1, np.where(2 * n < found.end - found.start, 2, 3)))

    h, same = found.hashes, _inside(found)
    again = np.zeros(len(h), np.int64)
    again[1:] = same & (h[1:] == h[:-1])
    size = np.minimum((found.end - found.start) // 6, 3)
    return share(UPPER) + 4 * share(SYMBOL) + 16 * share(DIGIT) + 64 * size + 256 * again


def _features(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = shared.value
        for batch in batches:
            rows = []
            for _, _, found in batches_of_words(batch.column("text")):
                first, n = found.first, np.diff(found.first)
                means = np.zeros((len(n), 2 * WIDTH + 3))
                full = np.flatnonzero(n)
                if len(full):
                    words = vectors[(found.hashes % U64(BUCKETS)).astype(np.int64)]
                    means[full, :WIDTH] = np.add.reduceat(words, first[full]) / n[full, None]
                    kinds = SHAPE_VECTORS[shapes(found)].astype(np.float32)
                    means[full, WIDTH:2 * WIDTH] = np.add.reduceat(kinds, first[full]) / n[full, None]
                    for k in full:
                        h = found.hashes[first[k]:first[k + 1]]
                        pairs = np.unique(mix(h[:-1] * U64(3) + h[1:]))
                        means[k, -2] = 1 - len(pairs) / max(1, len(h) - 1)
                        means[k, -3] = len(np.unique(h)) / len(h)
                means[:, -1] = np.log1p(n) / 10
                rows += [x.tobytes() for x in means.astype(np.float32)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "features"])
    return run


class Network:
    """Two layers with a temperature; fitted by Adam on standardised inputs."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.mean) / self.scale
        aside = rng.random(len(x)) < 0.2 if len(x) >= 50 else np.zeros(len(x), bool)
        self.temperature = 1.0
        self.w = [rng.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden),
                  rng.standard_normal(hidden) / np.sqrt(hidden), np.zeros(())]
        first, second = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w]
        train = np.flatnonzero(~aside)
        for step in range(1, steps + 1):
            at = rng.choice(train, min(256, len(train)))
            h = np.maximum(x[at] @ self.w[0] + self.w[1], 0)
            off = (1 / (1 + np.exp(-np.clip(h @ self.w[2] + self.w[3], -30, 30))) - y[at]) / len(at)
            back = np.outer(off, self.w[2]) * (h > 0)
            for k, g in enumerate([x[at].T @ back + 1e-4 * self.w[0], back.sum(axis=0), h.T @ off, off.sum()]):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.w[k] = self.w[k] - 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        if aside.any():
            z = self._logits(x[aside])
            loss = lambda t: np.mean(np.logaddexp(0, np.where(y[aside] > 0, -z, z) / t))
            self.temperature = min(np.geomspace(0.3, 10, 60), key=loss)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w[0] + self.w[1], 0) @ self.w[2] + self.w[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits((x - self.mean) / self.scale) / self.temperature, -30, 30)))


def _scores(model: Network | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("features").to_pylist()), np.float32).reshape(batch.num_rows, -1)
            score = model.probability(x) if model else np.full(len(x), 0.5)
            yield pa.record_batch([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])
    return run


def quality_scores(docs: DataFrame, labels: DataFrame, most_labelled: int = MAX_LABELLED) -> DataFrame:
    """(doc_id, score): the probability that a text is of good quality.

    ``labels`` holds doc_id and quality (0 or 1); rows with a null in either
    are left out.  Word vectors come from all texts.  The network is fitted on
    at most ``most_labelled`` labelled documents, chosen by a hash of their id;
    without any, every score is 0.5.  A null text counts as empty and is scored
    like one; repeated rows are scored one by one.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "quality")
    shared = spark.sparkContext.broadcast(word_vectors(docs))
    kind = docs.schema["doc_id"].dataType.simpleString()
    features = scratch.save(docs.select("doc_id", "text").mapInArrow(_features(shared), f"doc_id {kind}, features binary"), "features")
    known = labels.filter("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("y"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    fitted = features.join(chosen, "doc_id").orderBy("doc_id", "features").toPandas()
    model = None
    if len(fitted):
        model = Network(np.frombuffer(b"".join(map(bytes, fitted["features"])), np.float32).reshape(len(fitted), -1).astype(np.float64), fitted["y"].to_numpy())
    return features.mapInArrow(_scores(model), f"doc_id {kind}, score double")


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, fitted without the held-out quarter of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = quality_scores(read(spark, root, "documents"), read(spark, root, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
