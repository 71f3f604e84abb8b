"""Text likelihood under a hidden Markov model.

Latent states emit symbols: a frequent word each, or a class of rarer words that
end alike.  Baum-Welch counts of all training texts are summed over partitions
and give the next parameters.  A text's likelihood is the scaled forward
recursion over its symbols, times the chance of each rarer word within its
class, which comes from a join with the counts of all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.scratch import Scratch, read
from tidecast.llm.sums import as_slices, summed
from tidecast.llm.textbytes import U64, Words, batches_of_words, mix

FREQUENT = 1 << 15
CLASSES = 1 << 10
END = FREQUENT + CLASSES
SYMBOLS = END + 1
STATES = 6
STRETCH = 64        # tokens that the training recursion sees in a row
STRETCHES = 4096    # stretches that are run side by side


def _classes(found: Words) -> np.ndarray:
    """A class for each word from its last three bytes."""
    tail = np.zeros(len(found.hashes), U64)
    for k in range(1, 4):
        at = found.end - k
        byte = np.where(at >= found.start, found.data[np.maximum(at, 0)], 0).astype(U64)
        tail = tail * U64(257) + np.where((byte >= 65) & (byte <= 90), byte + U64(32), byte)
    return (mix(tail) % U64(CLASSES)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, classes, counts = [np.zeros(0, U64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, _, found in batches_of_words(batch.column("text")):
            h, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
            hashes.append(h)
            classes.append(_classes(found)[first])
            counts.append(n)
        h, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        n = np.bincount(place, np.concatenate(counts), len(h)).astype(np.int64)
        yield pa.record_batch([pa.array(h.view(np.int64)), pa.array(np.concatenate(classes)[first]), pa.array(n)], ["word", "class", "n"])


def _code(shared):
    """Symbols of each text, and its rarer words with how often it has them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs = shared.value  # sorted frequent words, log10(count + 1) of each
        for batch in batches:
            for row, end, found in batches_of_words(batch.column("text")):
                at = np.minimum(np.searchsorted(words, found.hashes), max(0, len(words) - 1))
                known = words[at] == found.hashes if len(words) else np.zeros(len(at), bool)
                symbols = np.where(known, at, FREQUENT + _classes(found)).astype("<u2")
                sums = np.concatenate([[0], np.cumsum(np.where(known, logs[at] if len(words) else 0, 0))])
                coded, rare, times = [], [], []
                for a, b in zip(found.first[:-1], found.first[1:]):
                    coded.append(symbols[a:b].tobytes() + np.array([END], "<u2").tobytes())
                    h, n = np.unique(found.hashes[a:b][~known[a:b]], return_counts=True)
                    rare.append(h.view(np.int64))
                    times.append(n)
                some = batch.slice(row, end - row)
                yield pa.record_batch([some.column("doc_id"), some.column("train"), pa.array(coded, pa.binary()),
                                       pa.array(sums[found.first[1:]] - sums[found.first[:-1]]),
                                       pa.array(rare, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                                      ["doc_id", "train", "symbols", "frequent_log", "rare", "times"])
    return run


class Model:
    """Start, transition and emission probabilities."""

    def __init__(self, counts: np.ndarray, states: int, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.base = (counts + 0.5) / (counts + 0.5).sum()
        self.start = np.full(states, 1 / states)
        self.move = np.full((states, states), 0.05 / max(1, states - 1))
        np.fill_diagonal(self.move, 0.95 if states > 1 else 1.0)
        emit = self.base * np.exp(rng.standard_normal((states, len(counts))))
        self.emit = emit / emit.sum(axis=1, keepdims=True)

    def updated(self, sums: np.ndarray) -> None:
        """The next parameters from Baum-Welch counts; the corpus-wide shares smooth the emissions."""
        k = len(self.start)
        start, move, emit = sums[:k], sums[k:k + k * k].reshape(k, k), sums[k + k * k:].reshape(k, -1)
        self.start = (start + 1) / (start + 1).sum()
        self.move = (move + 0.1) / (move + 0.1).sum(axis=1, keepdims=True)
        emit = emit + (1 + 0.01 * emit.sum(axis=1, keepdims=True)) * self.base
        self.emit = emit / emit.sum(axis=1, keepdims=True)


def _expect(shared):
    """Baum-Welch counts of a partition's training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        k = len(model.start)
        emit_by_symbol = np.ascontiguousarray(model.emit.T).astype(np.float32)
        move = model.move.astype(np.float32)
        start_sum, move_sum, emit_sum = np.zeros(k), np.zeros((k, k)), np.zeros((k, SYMBOLS))

        def add(stream: np.ndarray) -> None:
            seen = stream.reshape(-1, STRETCH).T
            chance = emit_by_symbol[seen]  # step, stretch, state
            ahead = np.empty_like(chance)
            scale = np.empty(seen.shape, np.float32)
            now = model.start.astype(np.float32)
            for t in range(len(seen)):
                now = (now if t == 0 else now @ move) * chance[t]
                scale[t] = now.sum(axis=1)
                now = now / scale[t][:, None]
                ahead[t] = now
            back = np.ones_like(now)
            for t in range(len(seen) - 1, -1, -1):
                state = ahead[t] * back
                ahead[t], before = state, ahead[t - 1]
                if t:
                    here = chance[t] * back / scale[t][:, None]
                    move_sum[:] += move * (before.T @ here)
                    back = here @ move.T
            start_sum[:] += ahead[0].sum(axis=0)
            for state in range(k):
                emit_sum[state] += np.bincount(seen.reshape(-1), ahead[:, :, state].reshape(-1), SYMBOLS)

        rest = np.zeros(0, np.int64)
        for batch in batches:
            rest = np.concatenate([rest, np.frombuffer(b"".join(batch.column("symbols").to_pylist()), "<u2").astype(np.int64)])
            while len(rest) >= STRETCH * STRETCHES:
                add(rest[:STRETCH * STRETCHES])
                rest = rest[STRETCH * STRETCHES:]
        full = len(rest) // STRETCH * STRETCH
        if full:
            add(rest[:full])
        if len(rest) > full:  # the last few tokens, as one short stretch padded by texts' ends
            add(np.concatenate([rest[full:], np.full(STRETCH - len(rest) + full, END)]))
        yield from as_slices(np.concatenate([start_sum, move_sum.reshape(-1), emit_sum.reshape(-1)]), SYMBOLS)
    return run


def _forward(shared):
    """log10 likelihood of each text's symbols, all texts of a batch side by side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, class_log = shared.value
        emit_by_symbol = np.ascontiguousarray(model.emit.T)
        for batch in batches:
            coded = batch.column("symbols").to_pylist()
            size = np.array([len(x) // 2 for x in coded])
            order = np.argsort(-size, kind="stable")
            stream = np.frombuffer(b"".join(coded), "<u2").astype(np.int64)
            first = (np.cumsum(size) - size)[order]
            active = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")  # texts longer than t
            total, now = np.zeros(len(size)), np.zeros((len(size), len(model.start)))
            for t, n in enumerate(active):
                now = (np.broadcast_to(model.start, (n, len(model.start))) if t == 0 else now[:n] @ model.move) * emit_by_symbol[stream[first[:n] + t]]
                scale = now.sum(axis=1)
                now = now / scale[:, None]
                total[:n] += np.log10(scale)
            likelihood = np.empty(len(size))
            likelihood[order] = total
            sums = np.concatenate([[0], np.cumsum(class_log[stream])])
            ends = np.cumsum(size)
            yield pa.record_batch([batch.column("row"), pa.array(size), pa.array(likelihood - (sums[ends] - sums[ends - size]))],
                                  ["row", "n_tokens", "symbol_score"])
    return run


def text_likelihoods(docs: DataFrame, train: Column, states: int = STATES, rounds: int = 6) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every text.

    ``train`` marks the rows to learn from.  Tokens are lower-cased words and
    one end per text; a null text is just its end.  base_score is the add-one
    unigram log10 probability, score the model's.  n_known counts tokens that
    the training texts have.  Repeated rows are scored, and counted in
    training, one by one.  Without training rows all words are unseen.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "latent-model")
    rows = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    counts = scratch.save(rows.filter("train").select("text").mapInArrow(_count_words, "word long, class long, n long")
                          .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "counts")
    n_texts = rows.filter("train").count()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()  # the states' own vocabulary; all others go by class
    words = top["word"].to_numpy(np.int64).view(U64)
    order = np.argsort(words)
    words, often = words[order], top["n"].to_numpy(np.float64)[order]
    per_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    in_class = np.ones(CLASSES)
    symbol_counts = np.zeros(SYMBOLS)
    symbol_counts[:len(words)], symbol_counts[END] = often, n_texts
    n_class, v_class = np.zeros(CLASSES), np.zeros(CLASSES)
    n_class[per_class["class"]], v_class[per_class["class"]] = per_class["n"], per_class["words"]
    np.subtract.at(n_class, top["class"].to_numpy(np.int64), top["n"].to_numpy(np.float64))
    np.subtract.at(v_class, top["class"].to_numpy(np.int64), 1)
    symbol_counts[FREQUENT:END] = n_class
    in_class += n_class + v_class
    train_tokens = int(per_class["n"].sum()) + n_texts
    distinct = int(per_class["words"].sum()) + (n_texts > 0)

    frequent = spark.sparkContext.broadcast((words, np.log10(often + 1)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = scratch.save(rows.mapInArrow(_code(frequent), f"doc_id {kind}, train boolean, symbols binary, frequent_log double, rare array<long>, times array<long>")
                         .withColumn("row", F.monotonically_increasing_id()), "coded")
    model = Model(symbol_counts, states)
    for _ in range(rounds if n_texts else 0):
        parts = coded.filter("train").select("symbols").mapInArrow(_expect(spark.sparkContext.broadcast(model)), "slice int, sums binary")
        model.updated(summed(parts, states + states * states + states * SYMBOLS, SYMBOLS))

    class_log = np.zeros(SYMBOLS)
    class_log[FREQUENT:END] = np.log10(in_class)
    forward = coded.select("row", "symbols").mapInArrow(_forward(spark.sparkContext.broadcast((model, class_log))), "row long, n_tokens long, symbol_score double")
    pairs = coded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    rarer = (pairs.join(counts.select("word", "n"), "word").groupBy("row")
             .agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log"), F.sum("times").alias("rare_known")))
    own = coded.select("row", "doc_id", "frequent_log", F.coalesce(F.aggregate("times", F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)).alias("n_rare"))
    joined = own.join(forward, "row").join(rarer, "row", "left")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    end_known = 1 if n_texts else 0
    base = F.col("frequent_log") + rare_log + float(np.log10(n_texts + 1)) - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))
    return joined.select("doc_id", "n_tokens",
                         (F.col("n_tokens") - 1 - F.col("n_rare") + F.coalesce("rare_known", F.lit(0)) + end_known).cast("long").alias("n_known"),
                         F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("symbol_score") + rare_log).alias("score"))


def text_likelihoods_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of all but the held-out seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = text_likelihoods(read(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
