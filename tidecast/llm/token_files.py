"""Token ids of a corpus as compact files, in the order of doc_id.

``write_tokens`` encodes every text with a public tokenizer, counts all ids,
gives them a canonical length-limited Huffman code and writes blocks of
documents.  A block is one Parquet row: the documents' ids and token counts,
the packed bits, and the bit offset of every 256th id.  It decodes without any
other block, from any of these offsets.  ``read_tokens`` reads such a folder
back.  Folder layout: ``codebook`` (length of each id's code), ``blocks``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.bpe import byte_characters
from tidecast.llm.huffman import Codebook, code_lengths
from tidecast.llm.scratch import Scratch, read
from tidecast.llm.textbytes import Remembered

BLOCK_TOKENS = 1 << 19
CHECKPOINT_EVERY = 256
CACHED_PIECES = 500_000
TEXTS_AT_ONCE = 1000
OUT_BYTES = 8 << 20

# White space other than space and newline, which may join its neighbours in ways
# that cutting at spaces would miss.
RARE_SPACE = re.compile("[\t\x0b\x0c\r\x1c-\x1f\x85\xa0  -     　]")
# A word with the space before it; else white space, whose last character goes with the next word.
PIECES = re.compile(r" ?[^ \n]+|[ \n]+(?![^ \n])|[ \n]+")


class PieceEncoder:
    """A byte-level tokenizer that looks repeated words up instead of encoding them.

    Such tokenizers never join a word with the white space after it, so a text is
    the concatenation of its space-led words.  Texts in which that may fail (rare
    white space, special tokens) are encoded whole.  Nor do they join a letter with
    the punctuation after it, so words share an entry whatever follows them.  A word
    of letters alone needs no splitting and goes straight to the library's merges.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = Remembered(self._piece, CACHED_PIECES)

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        word = piece.rstrip(punctuation)
        if word != piece and word[-1:].isalpha():
            return self.known[word] + self.known[piece[len(word):]]
        if word.removeprefix(" ").isalpha():
            symbols = word.encode().decode("latin-1").translate(self.characters)
            return np.array([token.id for token in self.merges.tokenize(symbols)], "<u4").tobytes()
        return self._library(piece)

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        if RARE_SPACE.search(text) or any(s in text for s in self.specials):
            return self._library(text)
        return b"".join(map(self.known.__getitem__, PIECES.findall(text)))


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def _tokenize(path: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(path), TaskContext.get().partitionId(), 0
        tail = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for row in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(row, TEXTS_AT_ONCE)
                encoder.known.trim()
                ids = [encoder.encode(text or "") + tail for text in some.column("text").to_pylist()]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                at = before + np.cumsum(n) - n
                before += int(n.sum())
                yield pa.record_batch([pa.array(np.full(len(n), part, np.int32)), pa.array(at), some.column("doc_id"),
                                       pa.array(n), pa.array([_narrow(x) for x in ids], pa.binary())],
                                      ["part", "at", "doc_id", "n", "ids"])
    return run


def _narrow(ids: bytes) -> bytes:
    """Low bytes, then the higher bytes of 32-bit ids: compresses far better."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def _wide(ids: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(ids, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            some = np.bincount(_wide(ids.as_py()))
            if len(some) > len(counts):
                some[:len(counts)] += counts
                counts = some
            else:
                counts[:len(some)] += some
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "n"])


BLOCK = "part int, at long, n_tokens long, doc_ids array<{id}>, doc_tokens array<long>, checkpoints array<long>, payload binary"


def _pack(lengths: np.ndarray, doc_type: pa.DataType | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([_wide(x[4]) for x in held])
            payload, checkpoints = book.encode(ids, CHECKPOINT_EVERY)
            docs = pa.array([x[2] for x in held])
            columns = [[held[0][0]], [held[0][1]], [len(ids)], None, [[x[3] for x in held]], [checkpoints], [payload]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), None, pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            arrays = [pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs.cast(kind)) if c is None else pa.array(c, k)
                      for c, k in zip(columns, kinds)]
            return pa.record_batch(arrays, ["part", "at", "n_tokens", "doc_ids", "doc_tokens", "checkpoints", "payload"])

        kind, size = None, 0
        for batch in batches:
            kind = batch.column("doc_id").type
            for row in zip(*(batch.column(c).to_pylist() for c in ("part", "at", "doc_id", "n", "ids"))):
                if held and (size >= BLOCK_TOKENS or row[0] != held[-1][0] or row[1] != held[-1][1] + held[-1][3]):
                    yield block()
                    held, size = [], 0
                held.append(row)
                size += row[3]
        if held:
            yield block()
    return run


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None, limit: int = 16) -> None:
    """Write the ids of all texts to ``folder`` in ascending order of doc_id.

    A null text counts as empty; ``end_id`` is appended to every document.
    A null doc_id comes first; rows with equal doc_id are all kept, in no
    stated order.  Columns other than doc_id and text are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token-files")
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = scratch.save(ordered.mapInArrow(_tokenize(tokenizer, end_id), f"part int, at long, doc_id {kind}, n long, ids binary"), "ids")
    # One row per id of the vocabulary reaches the Spark driver, whatever the corpus.
    counts = tokens.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    dense = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    dense[counts["id"].to_numpy(np.int64)] = counts["n"]
    lengths = code_lengths(dense, limit)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/codebook")
    (tokens.mapInArrow(_pack(lengths), BLOCK.format(id=kind))
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))


def _unpack(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                start, total = batch.column("start")[row].as_py(), batch.column("n_tokens")[row].as_py()
                docs = batch.column("doc_ids")[row].values
                n = batch.column("doc_tokens")[row].values.to_numpy()
                ids = book.decode(batch.column("payload")[row].as_py(), total,
                                  batch.column("checkpoints")[row].values.to_numpy(), CHECKPOINT_EVERY).astype("<u4")
                ends = np.cumsum(n)
                cuts = np.searchsorted(ends, np.arange(OUT_BYTES // 4, total + OUT_BYTES // 4, OUT_BYTES // 4), "left") + 1
                low = 0
                for high in [*dict.fromkeys(cuts.tolist()), len(n)]:
                    high = min(high, len(n))
                    if high > low:
                        at = ends[low:high] - n[low:high]
                        yield pa.record_batch(
                            [docs.slice(low, high - low), pa.array(start + at), pa.array(n[low:high]),
                             pa.array([ids[a:b].tobytes() for a, b in zip(at, ends[low:high])], pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"])
                        low = high
    return run


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids
    (little-endian unsigned 32-bit) of every document in a token folder."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/codebook").first()["lengths"], np.uint8)
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per written part, then running sums over them: a part's own offset is in its blocks.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    base = parts.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    placed = blocks.join(F.broadcast(base), "part").withColumn("start", F.col("base") + F.col("at"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.select("start", "n_tokens", "doc_ids", "doc_tokens", "checkpoints", "payload").mapInArrow(
        _unpack(lengths), f"doc_id {kind}, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and describe what reading them returns."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = Scratch(spark, "token-corpus").folder
    write_tokens(read(spark, root, "documents"), tokenizer, folder, end_id=2)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
