import numpy as np

from tidecast.llm import embedding_dedup, huffman, page_text


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 16))
    vectors = [(c + 0.12 * rng.standard_normal(16)).tolist() for c in centres for _ in range(40)]
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, vectors[3], [2 * x for x in vectors[3]], [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors)]
    out = embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, unit string"), window=16).collect()
    good = [i for i, v in enumerate(vectors) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    m = np.array([vectors[i] for i in good])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    links = dict(zip(good, ((m @ m.T >= 0.9).sum(axis=1) - 1).tolist()))
    assert {r.vec_id: r.n_links for r in out} == {i: links.get(i, 0) for i in range(len(vectors))}
    assert all(r.kept == (r.component_id == r.vec_id) for r in out)


def test_lone_pairs_are_found_however_many_vectors(spark):
    rng = np.random.default_rng(5)
    m = rng.standard_normal((4_000, 64))
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    off = m[2000:2300] - (m[2000:2300] * m[:300]).sum(axis=1, keepdims=True) * m[:300]
    m[2000:2300] = 0.701 * m[:300] + (1 - 0.701 ** 2) ** 0.5 * off / np.linalg.norm(off, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>")
    groups = embedding_dedup.embedding_groups(vectors, least=0.7, window=16)
    assert groups.filter("component_id = vec_id - 2000").count() >= 290


def test_huffman_round_trip_and_limit():
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.geometric(0.02, 5_000), 3_000)
    counts = np.bincount(ids, minlength=3_001)
    lengths = huffman.code_lengths(counts, 12)
    used = lengths[lengths > 0].astype(float)
    assert lengths.max() <= 12 and (2 ** -used).sum() <= 1
    book = huffman.Codebook(lengths)
    for n in (0, 1, 255, 256, 257, 5_000):
        payload, checkpoints = book.encode(ids[:n], 256)
        assert (book.decode(payload, n, checkpoints, 256) == ids[:n]).all()


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><p>Open daily</p>
<article><header><h1>Title %d</h1></header><p>First &amp; <b>bold</b>
 text %d<p>Second<br>line<aside>More</aside><div id="comments"><p>Nice!</p></div></article><footer>&copy; us</footer>"""


def test_page_text(spark):
    rows = [(i, "http://Site.example/a", PAGE % (i, i)) for i in range(12)] + [(90, None, None), (91, "http://b.example", "")]
    rows += [(100 + i, "https://plain.example/", f"<body><p>Same on all pages</p><i>x</i><div>Only here {i}</div>") for i in range(12)]
    out = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[3] == "Title 3\nFirst & bold text 3\nSecond line"
    assert out[90] == out[91] == ""
    assert out[105] == "Only here 5"


def test_article_among_other_parts():
    text = page_text.main_text
    assert text('<p title="a>b">x</p>') == "x"
    assert text('<article><table class="market-share"><tr><td>1</td></tr></table><section id="related work">w</section></article>') == "1\nw"
    assert text("<article>Teaser</article><article><p>The long text of the article</p></article>") == "The long text of the article"
    assert text('<article>Text<ul class="reader-posts"><li>Nice</li></ul><article class="comment">A comment longer than the text</article></article>') == "Text"
    assert text("<div>" * 20_000 + "deep") == "deep"


def test_template_tells_the_article_from_other_varying_text(spark):
    page = """<html><body><div class="top"><span>Pages {0} to {1}</span></div><div class="text"><h1>Title {0}</h1><p>Sentence {0} of a text, which goes on.</p>
<p>It ends with {1}.</p></div><div class="more"><i>Other story {1}</i></div></body></html>"""
    rows = [(i, "http://plain.example/a", page.format(i, i + 1)) for i in range(12)] + [(50, "http://small.example/a", page.format(50, 51))]
    out = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[i] == f"Title {i}\nSentence {i} of a text, which goes on.\nIt ends with {i + 1}." for i in range(12))
    assert out[50].startswith("Pages 50 to 51\nTitle 50")  # one page alone has no template
