"""Pages, vectors, quality scores and the pipeline, on rows made up here."""

from __future__ import annotations

import base64
import hashlib
import pathlib
import random

import numpy as np
import pytest

from people_profiler.llm import archives, page_text, quality, vectors


def test_archive_round_trip(spark, scratch):
    rows = [(5, "http://a/5", "<p>é</p>"), (2, "http://a/2\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""), (9, "u", "WARC/1.1\r\n\r\nx\r\n\r\n"), (None, "u", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archive(pages, f"{scratch}/warc")
    records = archives.read_archive(spark, f"{scratch}/warc")
    found = {r.page_id: r for r in archives.resolve_revisits(records).collect()}
    first = {"<p>é</p>": 2, "": 3, rows[4][2]: 9}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = found[page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = first[html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if original == page_id else ("revisit", original))
    assert {bytes(r.payload).decode() for r in records.collect() if r.payload is not None} == set(first)
    # Files of at most 40 bytes of payload, and a longer one for itself.
    long = pages.unionAll(spark.createDataFrame([(i, "u", "x" * (i - 90)) for i in range(100, 160)], pages.schema)).coalesce(1)
    archives.write_archive(long, f"{scratch}/small", file_bytes=40)
    files = [f.read_bytes() for f in pathlib.Path(f"{scratch}/small").glob("part-*")]
    kept = [[len(r["payload"]) for r in archives.parse_records(f)] for f in files]
    assert all(sum(sizes) <= 40 or len(sizes) == 1 for sizes in kept) and max(map(len, kept)) > 1
    assert sum(map(len, kept)) == long.count()
    archives.write_archive(pages.where("false"), f"{scratch}/none")
    assert archives.read_archive(spark, f"{scratch}/none").count() == 0


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>The &amp; title</h1><span>By someone</span></header><p>First <b>bold</b>
 text&nbsp;here<br>next<p>Second &lt;tag&gt; &eacute;<form><input name=q>Ask</form><ul><li>one<li>two</ul>
<div id="comments"><p>Nice!</p></div></article><aside>Side</aside><footer>Foot</footer></body></html>"""


def test_main_text_of_a_marked_up_page():
    texts = [text for _, text in page_text.main_blocks(PAGE)]
    assert texts == ["The & title", "First bold text here next", "Second <tag> é", "one", "two"]


@pytest.mark.parametrize("wrapper", ['class="content-sidebar-wrap"', 'id="page" class="has-sidebar"', 'class="header-image"'])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_wrappers_named_after_their_sidebar_keep_the_article(wrapper, tag):
    page = f"""<body class="has-header"><div {wrapper}><{tag}><h1>Title</h1><p>The story.</p><div class="share">Share it</div></{tag}>
<div class="sidebar">Side</div><div class="related"><article>Other</article></div></div><div class="comments">Nice!</div></body>"""
    assert [text for _, text in page_text.main_blocks(page)] == ["Title", "The story."]


def test_teasers_marked_up_as_articles_do_not_replace_the_main_text():
    story, teasers = "<h1>Title</h1><p>A story longer than any teaser.</p>", "<article>Read this</article><article>And that</article>"
    found = lambda page: [text for _, text in page_text.main_blocks(page)]
    told = ["Title", "A story longer than any teaser."]
    assert found(f"<div>Top</div><main>{story}</main><section>{teasers}</section>") == told
    assert found(f"<div>Top</div><main>{story}{teasers}</main>") == [*told, "Read this", "And that"]
    assert found(f"<div>{story}</div>{teasers}") == [*told, "Read this", "And that"]
    assert found(f"<div>Top</div><article>{story}</article>{teasers}") == [*told, "Read this", "And that"]


def test_site_style_tree_finds_unmarked_boilerplate(spark):
    page = lambda i: f"<div><div>Home News Sport</div><div><p>Story {i} begins.</p><p>It ends after {i} lines.</p></div><div>All rights kept</div></div>"
    rows = [(i, f"https://site.example/{i}", page(i)) for i in range(30)] + [(90, "https://lone.example/", page(90)), (91, None, None), (92, "x", "plain < text"), (93, "https://site.example/x", "<p>cut <a hre")]
    found = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].text == f"Story {i} begins.\nIt ends after {i} lines." for i in range(30))
    assert found[90].text.startswith("Home News Sport\n")  # nothing to compare a single page with
    assert (found[91].text, found[91].n_chars) == ("", 0)
    assert found[93].text == "cut"


def test_copies_and_large_hosts_keep_their_articles(spark):
    page = lambda menu, *texts: f"<nav>{menu}</nav><article>{''.join(f'<p>{t}</p>' for t in texts)}</article>"
    rows = [(i, f"https://copies.example/{i}", page(i, "One story.", "Its end.")) for i in range(12)]
    rows += [(i, f"https://mixed.example/{i}", page(i, "One story." if i % 8 else f"Story {i}.", "Its end.")) for i in range(100, 116)]
    rows += [(i, f"https://large.example/{i}", page(i, f"Story {i}.", "An old tale." if i % 2 else f"Tale {i}.")) for i in range(1000, 5000)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {found[i] for i in range(12)} == {"One story.\nIts end."}
    assert (found[101], found[104]) == ("One story.\nIts end.", "Story 104.\nIts end.")
    assert found[1001] == "Story 1001.\nAn old tale."


@pytest.mark.parametrize("pages", [5, 20])
def test_recurring_parts_of_articles_stay_whatever_the_host_size(spark, pages):
    share = "<div><p>Print this</p><p>Save this</p></div>"
    page = lambda i: f"""<article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>{i} eggs<li>Salt</ul><h2>Method</h2><p>Stir {i} times.</p>
<div><p>Serve hot.</p></div>{share if pages > 5 else ""}</article>"""
    rows = [(i, f"https://dishes.example/{i}", page(i), "x", "y") for i in range(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string, common string")).collect()
    for r in found:
        i = r.page_id
        assert r.text == f"Dish {i}\nIngredients\n{i} eggs\nSalt\nMethod\nStir {i} times.\nServe hot."


def test_formulas_and_words_of_a_sentence_stay():
    found = lambda page: [text for _, text in page_text.main_blocks(page)]
    assert found('<p>Let <math><mi>x</mi><annotation encoding="tex">x</annotation></math> be prime') == ["Let x be prime"]
    assert found('<p>See the <span class="menu">menu</span> below</p><p><span class="share">Share</span> </p>') == ["See the menu below"]


@pytest.mark.parametrize("spread", [0.01, 1.0, 1e9])
def test_largest_products_equal_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6) * spread * (1 + i % 7)]) for i in range(400)]
    rows += [(600 + i, [-1e-20 if j == i else 0.5 * spread for j in range(6)]) for i in range(6)]
    rows += [(7, rows[7][1]), (1000, rows[0][1]), (401, None), (402, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (450, [float("nan")] * 6), (None, rows[0][1]), (500, [1.0, 2.0]), (550, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    held = lambda score: max(-(2**63), min(2**63 - 1, score))
    expected = set()
    for at, (query, q) in enumerate(usable):
        if query % 50 == 0:
            scores = sorted((-held(sum(a * b for a, b in zip(q, v, strict=True))), i) for j, (i, v) in enumerate(usable) if j != at and len(v) == len(q))
            expected |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in vectors.largest_products(df).collect()} == expected
    assert vectors.largest_products(df.where("false")).count() == 0


def test_quality_on_held_out_documents(spark):
    """Good rows are invented sentences, bad ones the same words in disorder."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9)))
    rows, labels = [], []
    for i in range(900):
        text = [word() for _ in range(rng.randint(20, 200))]
        good = i % 3 > 0
        rows.append((i, " ".join(text).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in text)))
        labels.append((i, int(good)))
    rows += [(2000, None), (2001, ""), (None, "text without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    found = quality.score_quality(docs, known).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(held_out) > 200 and np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held_out]) > 0.97
    assert {r.score for r in quality.score_quality(docs, known.where("false")).collect()} == {0.5}
    assert quality.score_quality(docs.where("false"), known).count() == 0
