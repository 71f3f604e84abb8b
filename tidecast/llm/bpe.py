"""Exact byte-pair encoding in linear time, and decoding.

The encoder never replays merges.  An Aho-Corasick automaton finds the longest
token at each position of a word; a token is accepted if it may stand beside
the one before it, which a table of merges decides; otherwise the next shorter
token is tried, and at last the token before is taken back.  Positions from
which no valid tokens lead on are marked, so each is left at most once.

Made for vocabularies of lower-case words whose last symbol carries an
end-of-word mark, over bytes written as printable characters.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.scratch import read
from tidecast.llm.textbytes import Remembered

CACHED_WORDS = 500_000
OUT_BYTES = 4 << 20
END = "\n"  # stands for the end-of-word mark; no printable byte uses it


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: printable Latin-1 as
    it is, every other byte as the next character from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    extra = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(extra)) for b in range(256)]


class Merges:
    """Vocabulary and merges of a word-level BPE, and the checks between tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.to_character = str.maketrans({i: c for i, c in enumerate(byte_characters())})
        texts = {self._marked(token): i for token, i in model["vocab"].items()}
        self.id_of = texts
        size = max([*model["vocab"].values(), *self.specials.values()]) + 1
        self.length = [0] * size
        self.parts: list[tuple[int, int] | None] = [None] * size
        self.rank = [-1] * size  # merge that makes a token; base symbols come first
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (self._marked(x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            if (token := texts.get(left + right)) is not None:
                self.merged.setdefault((texts[left], texts[right]), rank)
                if self.parts[token] is None:
                    self.parts[token] = (texts[left], texts[right])
                    self.rank[token] = rank
        # The next shorter token that begins each token.
        self.shorter: list[int | None] = [None] * size
        self.automaton = ahocorasick.Automaton()
        for text, i in texts.items():
            self.length[i] = len(text)
            self.shorter[i] = next((texts[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in texts), None)
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.beside: dict[tuple[int, int], bool] = {}

    def _marked(self, token: str) -> str:
        return token.removesuffix(self.suffix) + END if token.endswith(self.suffix) else token

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves these neighbours apart: undoing their merges from
        the latest, no pair at the seam may have been merged before the merge
        that hid it."""
        # ``bound`` is the earliest merge that took a symbol from the seam; of equal
        # ranks the left pair merges first, so a tie hides a pair on the right only.
        bound = float("inf")
        while True:
            if self.merged.get((left, right), bound) < bound:
                return False
            a, b = self.rank[left], self.rank[right]
            if a < 0 and b < 0:
                return True
            if a > b:
                bound, left = a, self.parts[left][1]
            elif b > a:
                bound, right = b + 0.5, self.parts[right][0]
            else:
                # The same merge on both sides: the left one was made first.
                bound, right = b + 0.5, self.parts[right][0]

    def encode_word(self, word: str) -> bytes:
        """Packed token ids of one word, given as byte characters without its mark."""
        text = word + END
        size, length, shorter, beside = len(text), self.length, self.shorter, self.beside
        longest = [0] * size
        most = [0] * size
        for end, token in self.automaton.iter(text):
            n = length[token]
            if n > most[end + 1 - n]:
                most[end + 1 - n] = n
                longest[end + 1 - n] = token
        longest.append(0)
        dead = bytearray(size + 1)
        dead[size - 1] = 1  # the mark is no token of its own
        tokens = array("I")
        at, token, before = 0, longest[0], -1
        while at < size:
            while token is not None:
                end = at + length[token]
                if not dead[end]:
                    if before < 0:
                        break
                    fits = beside.get((before, token))
                    if fits is None:
                        fits = beside[before, token] = self.compatible(before, token)
                    if fits:
                        break
                token = shorter[token]
            if token is not None:
                tokens.append(token)
                before, at = token, end
                token = longest[at]
            else:
                dead[at] = 1
                token = tokens.pop()
                at -= length[token]
                before = tokens[-1] if tokens else -1
        return tokens.tobytes()


class WordEncoder:
    """Encodes texts by their space-separated chunks and remembers frequent ones."""

    def __init__(self, path: str) -> None:
        self.merges = Merges(path)
        specials = sorted(self.merges.specials, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None
        self.known = Remembered(self._chunk, CACHED_WORDS)
        self.known[""] = b""
        self.marks = {mark: self._word(mark) for mark in ",."}

    def _word(self, word: str) -> bytes:
        return self.merges.encode_word(word.encode().decode("latin-1").translate(self.merges.to_character))

    def _chunk(self, chunk: str) -> bytes:
        # Variants of a known word: in lower case, or with a comma or full stop.
        if chunk[-1] in self.marks and chunk[-2:-1].lower().isalpha():
            return self.known[chunk[:-1]] + self.marks[chunk[-1]]
        if chunk.isascii() and chunk.isalpha():
            return self.merges.encode_word(chunk) if chunk.islower() else self.known[chunk.lower()]
        ids = []
        for part in self.special.split(chunk) if self.special else [chunk]:
            if part in self.merges.specials:
                ids.append(self.merges.specials[part].to_bytes(4, "little"))
                continue
            part = part if part.isascii() else unicodedata.normalize("NFC", part)
            # Each character by itself: a sigma at a word's end is like any other.
            part = part.lower() if "Σ" not in part else "".join(map(str.lower, part))
            ids += map(self._word, self.merges.words.findall(part))
        return b"".join(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        self.known.trim()
        if len(self.merges.beside) > CACHED_WORDS:
            self.merges.beside.clear()
        return [b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]


class OffsetTable:
    """All tokens' texts in one buffer, with the offset of each.

    A vocabulary without a decoder of its own is written as its tokens, end-of-word
    marks included, with one space between them.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        texts = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        pieces = [(texts[i] + " ").encode() if i in texts else b"" for i in range(max(texts) + 1)]
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.size = np.array([len(p) for p in pieces], np.int64)
        self.start = np.cumsum(self.size) - self.size

    def decode(self, ids: np.ndarray) -> str:
        sizes = self.size[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return ""
        at = np.arange(ends[-1]) + np.repeat(self.start[ids] - (ends - sizes), sizes)
        return self.data[at].tobytes()[:-1].decode()


_made: dict[tuple[type, str], object] = {}


def _per_worker(kind: type, path: str):
    if (kind, path) not in _made:
        _made[kind, path] = kind(path)
    return _made[kind, path]


def _rewrite(kind: type, method: str, path: str, source: str, target: str, most: int):
    """A mapInArrow function that adds column ``target``, in small batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = getattr(_per_worker(kind, path), method)
        for batch in batches:
            for row in range(0, batch.num_rows, most):
                some = batch.slice(row, most)
                made = convert(some.column(source).to_pylist())
                yield pa.record_batch([*some.columns, pa.array(made)], [*some.schema.names, target])
    return run


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``ids``: each text's token ids as a binary of little-endian
    unsigned 32-bit numbers.

    A null or empty text has no ids.  All columns pass through; an input column
    named ids is replaced.  Rows are encoded one by one, so repeated ones and
    ties need no rule, and an empty table stays empty.
    """
    return _with(docs.drop("ids"), "text", "ids binary", _TextIds, tokenizer)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text that its ``ids`` spell, special
    tokens included; null ids spell an empty text."""
    return _with(encoded.drop("decoded"), "ids", "decoded string", _IdsText, tokenizer)


class _TextIds(WordEncoder):
    def convert(self, texts: list[str | None]) -> list[bytes]:
        return self.encode([t or "" for t in texts])


class _IdsText(OffsetTable):
    def convert(self, rows: list[bytes | None]) -> list[str]:
        return [self.decode(np.frombuffer(ids or b"", "<u4")) for ids in rows]


def _with(df: DataFrame, source: str, target: str, kind: type, path: str) -> DataFrame:
    from pyspark.sql.types import StructType

    from tidecast.functions.workers import ensure_importable

    ensure_importable(df.sparkSession)
    name, made = target.split()
    schema = StructType([*df.schema.fields]).add(name, made)
    return df.mapInArrow(_rewrite(kind, "convert", path, source, name, 1000), schema)


def bpe_round_trip_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(read(spark, root, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return decode_documents(encoded, tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
