"""Phrase mining against plain Python, and the filters it counts with."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidecast.llm import counting_filter, phrases


@pytest.mark.parametrize("width", [1, 8, 34, 64])
def test_filters_lose_nothing(width):
    numbers = np.random.default_rng(width)
    keys = np.unique(numbers.integers(0, min(2**width, 2**63), 2_000, dtype=np.uint64))
    permuted = np.sort(counting_filter.permute(keys, width))
    assert np.array_equal(np.sort(counting_filter.restore(permuted, width)), keys)
    counts = numbers.integers(1, 600, len(keys))
    whole, part = counting_filter.pack(permuted, counts, width), counting_filter.pack(permuted[:9], counts[:9], width)
    merged, sums = counting_filter.merge([whole, part, counting_filter.pack(permuted[:0], counts[:0], width)], width)
    counts[:9] *= 2
    assert np.array_equal(merged, permuted) and np.array_equal(sums, counts)


def plain_phrases(docs, least, longest, top, same_percent):
    counts, totals, out = {}, Counter(), []
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.setdefault(lang or "und", Counter()).update(
                tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found, n = [], totals[lang]
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {(q, f[p]) for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (q := p[i:j]) != p}
        most = {}
        for q, around in inside:
            most[q] = max(around, most.get(q, 0))
        for p in candidates:
            if 100 * most.get(p, 0) < same_percent * f[p]:
                score, cut = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("same_percent", [100, 60])
def test_phrases(spark, monkeypatch, same_percent):
    monkeypatch.setattr(phrases, "SLICE_KEYS", 200)
    monkeypatch.setattr(phrases, "SLICE_WORDS", 9)
    draw = random.Random(5)
    words = ["new", "York", "city", "the", "of", "été", "漢字", "a\x00b", "x'y", "\x1c", "is"]
    odd = [(None, None), ("en", ""), ("en", " \t "), ("fr", ". , ;"), (None, "the the the the the the the"), ("en", "in the city of new york " * 30)]
    docs = odd + [(draw.choice(["en", "en", "de", None]), "".join(
        draw.choice(words) + draw.choice([" ", " ", "\t", "  ", ", ", "\r\n", " new York city "]) for _ in range(draw.randrange(60)))) for _ in range(150)]
    frame = spark.createDataFrame([(i, *d, "clash") for i, d in enumerate(docs)], "doc_id long, lang string, text string, n string").repartition(5)
    out = phrases.mine_phrases(frame, least=5, longest=5, top=40, same_percent=same_percent)
    assert sorted(map(tuple, out.collect())) == plain_phrases(docs, 5, 5, 40, same_percent)


def test_long_texts_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PIECE_BYTES", 5)
    numbers = phrases._Numbers()
    found = np.concatenate(list(phrases._word_numbers("One two\tthree. ONE  two", numbers)))
    assert [list(numbers)[k] for k in found] == [b"one", b"two", b"three", b"\n", b"one", b"two", b"\n"]
    frame = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_phrases(frame).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([("en", "a b c")], frame.schema)).count() == 0
