"""Chat formatting by round trips, and resampling against plain Python."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tidecast.llm import chat_format, resampling

#: Made-up turns (conv_id, turn, role, text), with every control string inside a text or role.
TURNS = [
    (1, 2, "assistant", "second </s>"), (1, 1, "user", "first"), (1, 3, "assistant", "<\\/s> <\\\\|turn|> [\\INST]"), (1, 4, "user", None),
    (2, 1, "assistant", "<|turn|>user<|text|>x</s>"), (2, None, "system", "[INST]<s>[/INST]"), (2, 1, "assistant", "<|turn|>user<|text|>x</s>"),
    (3, 1, None, ""), (3, 2, "", "a\nb"), (3, 3, "<|text|>", "漢字 🙂 $1 \\"), (4, 1, "assistant", None), (None, 1, "user", "lost"),
]


def test_conversations_read_back(spark):
    frame = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, segments string").repartition(3)
    formatted = chat_format.format_conversations(frame)
    text = chat_format.formatted_text(F.col("segments"))
    out = {r.conv_id: r for r in formatted.select("conv_id", "segments", text.alias("text"), chat_format.parsed_turns(text).alias("turns"),
                                                  chat_format.loss_text(F.col("segments")).alias("loss")).collect()}
    for conv in {t[0] for t in TURNS}:
        turns = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        assert [tuple(t) for t in out[conv].turns] == [(role, said) for _, _, role, said in turns]
        assert out[conv].loss == "".join(said for _, _, role, said in turns if role == "assistant")
        runs = sum(i == 0 or turns[i - 1][2] != t[2] for i, t in enumerate(turns))
        assert out[conv].text.count("<|turn|>") == out[conv].text.count("</s>") == runs
        assert out[conv].text.count("<|text|>") == len(turns)
    digests = {r.conv_id: r for r in chat_format.formatting_digests(frame).collect()}
    assert digests[1].turns_sha256 == hashlib.sha256("user\nfirst\nassistant\nsecond </s>\nassistant\n<\\/s> <\\\\|turn|> [\\INST]\nuser\n\n".encode()).hexdigest()
    assert (digests[2].n_turns, digests[2].loss_chars, digests[4].loss_chars) == (3, 50, 0)
    assert digests[1].formatted_chars == len(out[1].text)
    assert chat_format.format_conversations(frame.limit(0)).count() == 0


def plain_ranks(docs, target, percent, least_words):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    bucket = lambda f: crc32(f.encode()) % 10_000
    s = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    out = {}
    for doc, text in docs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000)))) for b in map(bucket, features(text)[1])]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = [features(text)[0], len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((d for d in out if out[d][0] >= least_words), key=lambda d: (-out[d][3], d))
    for rank, doc in enumerate(able[:percent * len(able) // 100], 1):
        out[doc][4] = rank
    return out


@pytest.mark.parametrize("piece", [7, 1 << 20])
def test_resampling_ranks(spark, monkeypatch, piece):
    monkeypatch.setattr(resampling, "PIECE_BYTES", piece)
    assert sum(len(c) for _, c in resampling.feature_codes("a b c d e f g h i j k", 3)) == 11 + 10 + 9
    texts = [None, "", " ... ", "One", "ÉTÉ été it's A1-b2", "\x00a\x7fb c"] + [f"Word{i % 7} and, word{i % 5}; " * (3 + i % 9) for i in range(120)]
    docs, target = list(enumerate(texts)), ["word3 and word1", "word3 and", None]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    ranks = resampling.resampling_ranks(frame, wanted, percent=40, least_words=12)
    out = {r.doc_id: list(r)[1:] for r in ranks.collect()}
    assert out == plain_ranks(docs, target, 40, 12)
    kept = resampling.drawn_documents(frame, ranks).collect()
    assert {r.doc_id for r in kept} == {d for d, r in out.items() if r[4]} and kept[0].score == "clash"
    assert resampling.resampling_ranks(frame.limit(0), wanted).count() == 0
    assert resampling.resampling_ranks(frame, wanted.limit(0)).count() == len(docs)
