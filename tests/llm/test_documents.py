"""Operators on documents against plain Python over a few odd rows."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.llm import bpe, latent_model, line_dedup, mixing, near_dedup, quality_model, quality_rules, token_files

BODY = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", "   \n\t", "Short text", BODY, BODY, BODY.upper(), BODY + " tail", BODY.replace("word30", "other"),
    "one\nShared line\ntwo", "  shared LINE \nthree", "Shared line", "a b c d e a b c d e x", "x" * 30_000 + " y" * 9_000,
    "Σίσυφος İstanbul   é <|endoftext|> it's 12 !!", "漢字 🙂\r\n\x1c end.",
]
SCHEMA = "doc_id long, text string, lang string, source string, n int, lines string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", "hot" if i % 3 else None, i, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def words(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(docs, keep_first):
    def key(line):
        return line.strip(" \t\n\r\x0b\x0c").encode().lower()

    holders = {}
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), []).append(i)
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, min_docs=3, keep_first=keep_first).collect()}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(set(holders[key(x)])) < 3 or keep_first and holders[key(x)][0] == i]
        assert (out[i].n_lines, out[i].n_dropped, out[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        assert out[i].lines == "clash"


def test_near_duplicates(docs):
    sets = []
    for text in TEXTS:
        w = words(text)
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    out = {r.doc_id: r for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert [(out[i].n_shingles, out[i].component_id, out[i].kept) for i in range(len(TEXTS))] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_links_through_one_of_many(spark):
    """Copies that each change their own words are alike only through the original."""
    base = [f"w{i}" for i in range(300)]
    rows = [(99, " ".join(base))]
    for i in range(12):
        own = list(base)
        for k in range(7):
            own[(i * 23 + k * 31) % 300] = f"new{i}x{k}"
        rows.append((i, " ".join(own)))
    out = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(296)} for i, t in rows}
    linked = [i for i in range(12) if 100 * len(sets[i] & sets[99]) >= 75 * len(sets[i] | sets[99])]
    assert len(linked) > 8
    assert {r.component_id for r in out if r.doc_id in [*linked, 99]} == {min(linked)}


def test_rule_ledger(docs):
    out = {r.doc_id: r for r in quality_rules.rule_ledger(docs).collect()}
    assert (out[12].n_words, out[12].n_repeat_words, out[12].word_chars) == (11, 10, 11)
    assert (out[0].n_words, out[0].failures & 1) == (0, 1)
    assert out[13].n_repeat_words == 9_000
    effects = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablations(quality_rules.rule_ledger(docs), 1).collect()}
    few = sum(len(words(t)) < 10 for t in TEXTS)
    assert effects == {"few_words": (few, few), "repeated_passages": (2, 2)}


def test_mixing_meets_targets(spark):
    rows = [(i, "word " * (1 + i % 7), "en" if i % 4 else "de", f"s{i % 3}", None) for i in range(600)] + [(900, None, None, None, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, weight string")
    out = mixing.mix_documents(frame, {"source": 0.5, "lang": 0.0}).toPandas()
    assert len(out) == 601 and not out[out.doc_id == 900].kept.any()
    shares = out.groupby("lang").weight.sum() / out.weight.sum()
    assert np.allclose(shares, 0.5, atol=0.002)
    assert out.probability.between(0, 1).all() and out.probability.max() == pytest.approx(1)


def test_a_rare_source_repeats_and_leaves_the_others(spark):
    rows = [(i, "word " * 50, "en", f"s{i % 4}") for i in range(4000)] + [(9000, "word", "en", "rare")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = mixing.mix_documents(frame, {"source": 0.7, "lang": 1.0}).toPandas()
    assert (out.copies * out.tokens).sum() / out.tokens.sum() == pytest.approx(1, abs=0.03)
    rare = out[out.source == "rare"].iloc[0]
    assert rare.copies in (int(rare.weight), int(rare.weight) + 1) and rare.copies > 10
    half = mixing.mix_documents(frame, {"source": 0.7, "lang": 1.0}, budget=100_000).toPandas()
    assert (half.copies * half.tokens).sum() == pytest.approx(100_000, rel=0.06)


def test_bpe_round_trip(docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files(docs, spark, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_tokens(docs, path, str(tmp_path / "tokens"), end_id=2)
    start = 0
    for r in token_files.read_tokens(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        ids = [*library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_likelihoods(docs):
    train = F.col("doc_id") % 4 != 1
    counts = Counter()
    for i, text in enumerate(TEXTS):
        if i % 4 != 1:
            counts.update([*words(text), "end"])
    total, distinct = sum(counts.values()), len(counts)
    for r in latent_model.text_likelihoods(docs, train).collect():
        tokens = [*words(TEXTS[r.doc_id]), "end"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert r.score < 0


def test_quality_scores_on_held_out(spark):
    good = [f"The {a} of the {b} was {c} and {a} again." for a in ("river", "town", "school") for b in ("king", "east", "north") for c in ("old", "new", "wide")]
    bad = [("BUY NOW!! " + w + " ") * 8 for w in ("cheap", "sale", "win", "free", "deal", "gold", "offer", "cash")] * 3
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(998, None), (999, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < len(good))) for i in range(len(good + bad)) if i % 3] + [(5000, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.quality_scores(frame, labels).collect()}
    assert scores[998] == scores[999]
    held = [i for i in range(len(good + bad)) if i % 3 == 0]
    assert all((scores[i] >= 0.5) == (i < len(good)) for i in held)


def test_empty_tables(docs, tokenizers):
    none = docs.limit(0)
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    for out in (line_dedup.drop_repeated_lines(none), near_dedup.near_duplicate_groups(none), quality_rules.rule_ledger(none),
                mixing.mix_documents(none), bpe.encode_documents(none, path), latent_model.text_likelihoods(none, F.lit(True)),
                quality_model.quality_scores(none, none.select("doc_id", F.lit(1).alias("quality")))):
        assert out.count() == 0


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    """Tiles of four sets find the same groups as comparing all pairs."""
    monkeypatch.setattr(near_dedup, "TILE_SETS", 4)
    rng = np.random.default_rng(4)
    rows = []
    for i in range(40):
        own = [f"w{k}" for k in range(200)]
        for k in rng.choice(200, rng.integers(2, 9), replace=False):
            own[k] = f"new{i}x{k}"
        rows.append((i, " ".join(own)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(196)} for _, t in rows]
    group = list(range(40))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    out = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in out} == dict(enumerate(group))
    assert 1 < len(set(group)) < 40
