"""Find word sequences that occur together more often than their parts explain.

Texts are cut into shards, each with its own word numbers.  The distinct words of
all shards meet slice by slice, and frequent ones get common numbers, which go
back to the shards that hold them.  Then sequences grow by one word at a time: a sequence of k + 1 words is the number of its first k words
and that of its last word, packed into one key.  Every shard counts its keys in
compact filters, the filters of all shards merge slice by slice, and frequent
keys get numbers, which go back to the shards that hold them.  A sequence can be
frequent only if all its parts are, so ever fewer places are left.

No table of words or sequences is collected or broadcast, and no key is hashed
into another's place, so all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.counting_filter import U64, CountingFilter, added, merge, pack, permute, restore, unpack
from tidecast.llm.scratch import Scratch, read

SHARD_WORDS = 1 << 22
SLICE_KEYS = 1 << 21
SLICE_WORDS = 1 << 20
PIECE_BYTES = 1 << 20
#: Rows hold up to a few megabytes.
ROWS_AT_ONCE = 8
#: A-Z count as a-z, a tab as a space; punctuation and line ends end a piece.
PIECE_TABLE = bytes(range(256)).lower().translate(bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" " + b"\n" * 9))
PIECE_END, NOTHING = b"\n", b""

SHARDS = "lang string, shard long, places binary, words binary, counts binary, n_words long, n long"
WORDS = "lang string, slice int, shard long, words binary, places binary, counts binary"
NUMBERED = "lang string, slice int, shard long, words binary, places binary, counts binary, ids binary"
STATE = "lang string, shard long, words binary, grams binary, n_keys long"
FILTERS = "lang string, slice int, shard long, size int, quotients binary, remainders binary, counts binary, large binary"
MERGED = "lang string, slice int, shard long, keys binary, counts binary, ids binary"
WHOLE = -1  # in place of a shard: the row with all frequent words or keys of a slice


class _Numbers(dict):
    """The next number for every new word; 0 ends a piece, 1 is no word."""

    def __init__(self) -> None:
        super().__init__({PIECE_END: 0, NOTHING: 1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _word_numbers(text: str | None, numbers: _Numbers) -> Iterator[np.ndarray]:
    """Numbers of a text's words and piece ends, about a megabyte at a time."""
    data = (text or "").encode().translate(PIECE_TABLE)
    at = 0
    while at < len(data):
        cut = data.find(b" ", at + PIECE_BYTES)
        cut = len(data) if cut < 0 else cut
        words = data[at:cut].replace(PIECE_END, b" \n ").split(b" ")
        found = np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))
        yield found[found != 1]
        at = cut
    yield np.zeros(1, np.uint32)


def _squeezed(numbers: np.ndarray) -> bytes:
    """Compressed numbers: all their lowest bytes, then all next ones, and so on."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unsqueezed(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _joined(words: list[bytes]) -> bytes:
    """Compressed words; none of them holds a space."""
    return zstandard.ZstdCompressor(level=1).compress(b" ".join(words))


def _parted(data: bytes) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(data).split(b" ")


def _schema(columns: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _batch(columns: str, rows: list[tuple]) -> pa.RecordBatch:
    schema = _schema(columns)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _table(columns: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_batches([_batch(columns, rows)] if rows else [], _schema(columns))


def _cut_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of SHARDS: one language each, of whole texts."""
    first = TaskContext.get().partitionId() << 32
    held: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
    n_held = n_shards = 0

    def rows() -> Iterator[pa.RecordBatch]:
        nonlocal n_shards
        for lang, (numbers, parts) in held.items():
            places = np.concatenate(parts)
            counts = np.bincount(places, minlength=len(numbers))[2:]
            if len(counts):
                yield _batch(SHARDS, [(lang, first + n_shards, _squeezed(places), _joined(list(numbers)[2:]), _squeezed(counts),
                                       len(counts), int(counts.sum()))])
                n_shards += 1

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            numbers, parts = held.setdefault(lang, (_Numbers(), []))
            for found in _word_numbers(text.as_py(), numbers):
                parts.append(found)
                n_held += len(found)
            if n_held > SHARD_WORDS:
                yield from rows()
                held, n_held = {}, 0
    yield from rows()


def _keys(words: np.ndarray, grams: np.ndarray, length: int, word_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a frequent sequence of ``length`` words and the one a word
    later both start, and the keys of the longer sequences there."""
    at = np.flatnonzero((grams[:-1] != 0) & (grams[1:] != 0))
    return at, (grams[at] << U64(word_bits)) | words[at + length].astype(U64)


def _state(lang: str, shard: int, words: np.ndarray, grams: np.ndarray, length: int) -> pa.Table:
    """A row of STATE with only the places that longer sequences need.

    A longer one may start where two sequences start in a row, and takes
    ``length`` words more.  The last place kept of each stretch starts none, so
    that stretches don't join."""
    starts = np.zeros(len(grams) + 1, bool)
    starts[:-2] = (grams[:-1] != 0) & (grams[1:] != 0)
    both = starts.copy()
    both[1:] |= starts[:-1]
    needed = both.copy()
    for k in range(2, max(length, 2) + 1):
        needed[k:] |= starts[:-k]
    grams = np.where(both[:-1], grams, U64(0))[needed[:-1]]
    words = grams.astype(np.uint32) if length == 1 else words[needed[:-1]]
    n_keys = int(starts.sum())
    return _table(STATE, [(lang, shard, _squeezed(words), None if length == 1 else _squeezed(grams), n_keys)] if n_keys else [])


def _sequences(words: pa.Scalar, grams: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Word and sequence numbers of a STATE row; sequences of one word are the words."""
    numbers = _unsqueezed(words.as_py(), np.uint32)
    return numbers, _unsqueezed(grams.as_py(), U64) if grams.is_valid else numbers.astype(U64)


def _slice_words(slices: int):
    """Every shard's words, dealt to slices by their CRC."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, shard, joined, counts in zip(*(batch.column(c) for c in ("lang", "shard", "words", "counts"))):
                words, counts = _parted(joined.as_py()), _unsqueezed(counts.as_py(), np.int64)
                slice_of = np.fromiter(map(crc32, words), np.int64, len(words)) % slices
                order = np.argsort(slice_of, kind="stable")
                yield _batch(WORDS, [
                    (lang.as_py(), int(slice_of[places[0]]), shard.as_py(), _joined([words[i] for i in places]),
                     _squeezed(places.astype(np.uint32)), _squeezed(counts[places]))
                    for places in np.split(order, np.flatnonzero(np.diff(slice_of[order])) + 1)])
    return run


def _merge_words(least: int, slices: int):
    """Numbers of a slice's frequent words, and where each shard has them."""
    def run(parts: pa.Table) -> pa.Table:
        lang, k = parts["lang"][0].as_py(), parts["slice"][0].as_py()
        totals: dict[bytes, int] = {}
        for joined, counts in zip(parts["words"], parts["counts"]):
            for word, n in zip(_parted(joined.as_py()), _unsqueezed(counts.as_py(), np.int64).tolist()):
                totals[word] = totals.get(word, 0) + n
        frequent = {word: n for word, n in totals.items() if n >= least}
        if not frequent:
            return _table(NUMBERED, [])
        ids = {word: rank * slices + k + 1 for rank, word in enumerate(frequent)}
        as_numbers = lambda values: _squeezed(np.array(list(values), np.int64))
        rows = [(lang, k, WHOLE, _joined(list(ids)), None, as_numbers(frequent.values()), as_numbers(ids.values()))]
        for shard, joined, places in zip(parts["shard"], parts["words"], parts["places"]):
            own = np.array([ids.get(word, 0) for word in _parted(joined.as_py())], np.uint32)
            rows.append((lang, k, shard.as_py(), None, _squeezed(_unsqueezed(places.as_py(), np.uint32)[own != 0]), None, _squeezed(own[own != 0])))
        return _table(NUMBERED, rows)
    return run


def _unpack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, joined, counts, ids in zip(*(batch.column(c) for c in ("lang", "words", "counts", "ids"))):
            words = [word.decode() for word in _parted(joined.as_py())]
            yield pa.record_batch([pa.array([lang.as_py()] * len(words)), pa.array(_unsqueezed(ids.as_py(), np.int64)), pa.array(words),
                                   pa.array(_unsqueezed(counts.as_py(), np.int64))], ["lang", "id", "phrase", "n"])


def _number_words(shards: pa.Table, known: pa.Table) -> pa.Table:
    """A shard's places with common word numbers; rare words become piece ends."""
    if not shards.num_rows or not known.num_rows:
        return _table(STATE, [])
    numbers = np.zeros(shards["n_words"][0].as_py() + 2, np.uint32)
    for places, ids in zip(known["places"], known["ids"]):
        numbers[_unsqueezed(places.as_py(), np.uint32) + 2] = _unsqueezed(ids.as_py(), np.uint32)
    words = numbers[_unsqueezed(shards["places"][0].as_py(), np.uint32)]
    return _state(shards["lang"][0].as_py(), shards["shard"][0].as_py(), words, words.astype(U64), 1)


def _count_keys(length: int, word_bits: int, width: int, slice_bits: int):
    """Every shard's filters, one for each slice of the permuted keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, shard, words, grams in zip(*(batch.column(c) for c in ("lang", "shard", "words", "grams"))):
                _, keys = _keys(*_sequences(words, grams), length, word_bits)
                permuted, counts = added(np.sort(permute(keys, width)), np.ones(len(keys), np.int64))
                rest = width - slice_bits
                edges = np.searchsorted(permuted, np.arange(1 << slice_bits, dtype=U64) << U64(rest)).tolist() + [len(permuted)]
                rows = []
                for k, (start, end) in enumerate(zip(edges, edges[1:])):
                    if end > start:
                        rows.append((lang.as_py(), k, shard.as_py(), *pack(permuted[start:end] & U64((1 << rest) - 1), counts[start:end], rest)))
                yield _batch(FILTERS, rows)
    return run


def _merge_slice(least: int, width: int, slice_bits: int):
    """The frequent keys of a slice over all shards, and each shard's share of their numbers."""
    def run(filters: pa.Table) -> pa.Table:
        lang, k, rest = filters["lang"][0].as_py(), filters["slice"][0].as_py(), width - slice_bits
        packed = [CountingFilter(*row) for row in zip(*(filters[c].to_pylist() for c in CountingFilter._fields))]
        permuted, counts = merge(packed, rest)
        permuted, counts = permuted[counts >= least], counts[counts >= least]
        if not len(permuted):
            return _table(MERGED, [])
        ids = (np.arange(len(permuted), dtype=U64) << U64(slice_bits)) + U64(k + 1)
        keys = restore(permuted | (U64(k) << U64(rest)) if slice_bits else permuted, width)
        rows = [(lang, k, WHOLE, keys.tobytes(), counts.tobytes(), ids.tobytes())]
        for shard, part in zip(filters["shard"].to_pylist(), packed):
            own, _ = unpack(part, rest)
            at = np.minimum(np.searchsorted(permuted, own), len(permuted) - 1)
            rows.append((lang, k, shard, None, None, _squeezed(np.where(permuted[at] == own, ids[at], U64(0)))))
        return _table(MERGED, rows)
    return run


def _number_grams(length: int, word_bits: int, width: int, slice_bits: int):
    """A shard's places with the numbers of the frequent longer sequences that start there."""
    def run(state: pa.Table, replies: pa.Table) -> pa.Table:
        if not state.num_rows or not replies.num_rows:
            return _table(STATE, [])
        words, old = _sequences(state["words"][0], state["grams"][0])
        at, keys = _keys(words, old, length, word_bits)
        permuted, entry = np.unique(permute(keys, width), return_inverse=True)
        ids = np.zeros(len(permuted), U64)
        rest = width - slice_bits
        for k, part in zip(replies["slice"].to_pylist(), replies["ids"].to_pylist()):
            start = int(np.searchsorted(permuted, U64(k << rest)))
            part = _unsqueezed(part, U64)
            ids[start:start + len(part)] = part
        grams = np.zeros(len(words), U64)
        grams[at] = ids[entry]
        return _state(state["lang"][0].as_py(), state["shard"][0].as_py(), words, grams, length + 1)
    return run


def _unpack_frequent(word_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, *columns in zip(*(batch.column(c) for c in ("lang", "keys", "counts", "ids"))):
                keys, counts, ids = (np.frombuffer(c.as_buffer(), np.int64) for c in columns)
                yield pa.record_batch([pa.array([lang.as_py()] * len(keys)), pa.array(keys.view(U64) >> U64(word_bits)).cast(pa.int64()),
                                       pa.array(keys & ((1 << word_bits) - 1)), pa.array(ids), pa.array(counts)],
                                      ["lang", "first", "last", "id", "n"])
    return run


def frequent_phrases(docs: DataFrame, least: int, longest: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, n) of all phrases of up to ``longest`` words that
    occur ``least`` times, and (lang, n) with the number of all words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shards = scratch.save(texts.mapInArrow(_cut_shards, SHARDS), "shards", ROWS_AT_ONCE)
    totals = shards.groupBy("lang").agg(F.sum("n").alias("n"))
    slices = 1 + (shards.agg(F.sum("n_words")).first()[0] or 0) // SLICE_WORDS
    words = shards.select("lang", "shard", "words", "counts").mapInArrow(_slice_words(slices), WORDS)
    numbered = scratch.save(words.groupBy("lang", "slice").applyInArrow(_merge_words(least, slices), NUMBERED), "words", ROWS_AT_ONCE)
    vocabulary = scratch.save(numbered.filter(F.col("shard") == WHOLE).mapInArrow(_unpack_words, "lang string, id long, phrase string, n long"), "vocabulary")
    known = numbered.filter(F.col("shard") != WHOLE).select("shard", "places", "ids")
    state = shards.select("lang", "shard", "places", "n_words").groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(_number_words, STATE)
    found = [vocabulary]
    word_bits = gram_bits = int(vocabulary.agg(F.max("id")).first()[0] or 1).bit_length()
    for length in range(1, longest):
        state = scratch.save(state, f"places-{length}", ROWS_AT_ONCE)
        most = state.groupBy("lang").agg(F.sum("n_keys").alias("n")).agg(F.max("n")).first()[0]
        if not most:
            break
        width = gram_bits + word_bits
        if width > 64:
            raise OverflowError(f"{gram_bits} bits for phrases and {word_bits} for words don't fit into a key of 64; raise the least count")
        slice_bits = min(width - 1, (most // SLICE_KEYS).bit_length())
        filters = state.mapInArrow(_count_keys(length, word_bits, width, slice_bits), FILTERS)
        merged = scratch.save(filters.groupBy("lang", "slice").applyInArrow(_merge_slice(least, width, slice_bits), MERGED), f"merged-{length}", ROWS_AT_ONCE)
        grown = merged.filter(F.col("shard") == WHOLE).mapInArrow(_unpack_frequent(word_bits), "lang string, first long, last long, id long, n long")
        first = found[-1].select("lang", F.col("id").alias("first"), F.col("phrase").alias("start"))
        last = vocabulary.select("lang", F.col("id").alias("last"), F.col("phrase").alias("end"))
        found.append(scratch.save(grown.join(first, ["lang", "first"]).join(last, ["lang", "last"]).select(
            "lang", "id", F.concat_ws(" ", "start", "end").alias("phrase"), "n"), f"phrases-{length + 1}"))
        gram_bits = int(found[-1].agg(F.max("id")).first()[0] or 1).bit_length()
        replies = merged.filter(F.col("shard") != WHOLE).select("shard", "slice", "ids")
        state = state.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(_number_grams(length, word_bits, width, slice_bits), STATE)
    phrases = found[0].select("lang", "phrase", F.lit(1).alias("length"), "n")
    for length, level in enumerate(found[1:], 2):
        phrases = phrases.unionAll(level.select("lang", "phrase", F.lit(length).alias("length"), "n"))
    return phrases, totals


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, same_percent: int = 100) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``top`` phrases.

    Words are runs of characters other than space and tab, with A-Z as a-z;
    ``.,;:!?`` and line ends part a text into pieces, and a phrase lies within
    one.  Candidates have 2 to ``longest`` words and occur a >= ``least`` times.
    Cut in two after any word, with parts that occur l and r times among the n
    words of the language, a phrase scores floor(1000 * a * n / (l * r)); its
    lowest-scoring cut counts, the first of equals.  A phrase inside a longer
    candidate that occurs ``same_percent`` % as often is left out.  Equal scores
    go by a, then by phrase.

    Takes lang and text; other columns are not read.  A null language is
    ``und``, a null text empty, and repeated rows count each.  An empty table
    gives no rows.
    """
    phrases, totals = frequent_phrases(docs, least, longest, Scratch(docs.sparkSession, "phrases"))
    candidates = phrases.filter("length > 1").withColumn("words", F.split("phrase", " ", -1))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    counts = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "cut", F.col("n").alias("a"), part(F.lit(1), F.col("cut")).alias("first"),
        part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("rest"))
    scored = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("cast(1000 as decimal(4, 0)) * (cast(a as decimal(19, 0)) * cast(n as decimal(19, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "n")).alias("at"))

    # A phrase is at least as frequent as any that holds it, so those one word longer tell all.
    longer = candidates.filter("length > 2").select("lang", "n", F.explode(F.array(
        part(F.lit(1), F.col("length") - 1), part(F.lit(2), F.col("length") - 1))).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < same_percent * F.col("at.a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.select("lang", "phrase", "at.*").withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrases_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(read(spark, root, "documents"))
