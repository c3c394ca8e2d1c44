"""Web pages, archives, chats and embeddings, against brute force on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import tracemalloc
from collections import Counter

import numpy as np

from sluice.llm.archives import read_archives, write_archives
from sluice.llm.chats import chat_texts
from sluice.llm.site_trees import LEAST_PAGES, blocks, main_texts, parse, unimportant_branches
from sluice.llm.vectors import vector_duplicates

# Made-up pages of one site without an article element: the blocks named "phone" repeat on every page.
SITE = [
    (i, f"http://Shop.example:80/{i}", f"<body><div class=phone><p>Call us now &amp; save</p></div><div class=goods><h1>Item {i}</h1>"
     f"<p>Text  number\n{i * 7}<br>more <b>bold</b>text<p>open &eacute;nd {i}</div></body>")
    for i in range(20)
]


def test_main_text_drops_what_a_site_repeats(spark):
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(SITE, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Item {i}\nText number {i * 7} more boldtext\nopen énd {i}" for i in range(20)}


def test_main_text_of_odd_pages(spark):
    pages = {
        1: (None, ""), 2: ("", ""), 3: ("plain < text", "plain < text"), 4: ("<p>cut <a hre", "cut"),
        5: ("<nav>m</nav><article><header><h1>T</h1></header><p>a</p><div class='comments'>c</div></article><p>out</p>", "T\na"),
        6: ("<script>if (a<b) '<p>'</script><style>p{}</style><form>f</form><p>ok</p><!-- <p>no</p> -->", "ok"),
        7: ("<ul><li>a<li>b</ul></div></p>end", "a\nb\nend"), 8: ("<div>" * 3000 + "deep", "deep"),
    }
    rows = [(i, None if i % 2 else f"u{i}", html, "x") for i, (html, _) in pages.items()]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert {r.page_id: r.text for r in got} == {i: text for i, (_, text) in pages.items()}


def test_names_of_the_layout_do_not_drop_the_article(spark):
    pages = {
        1: ("<html class=no-sidebar><body class='right-sidebar'><p>a</p><div class=sidebar>s</div></body></html>", "a"),
        2: ("<p>o</p><article class='post comments-open'><header class='entry-header'><h1>T</h1></header><p>a</p></article>", "T\na"),
        3: ("<div id=page class=has-sidebar><p>o</p><article><div class=entry-header>T</div>a<p class=share>s</p></article></div>", "T\na"),
        4: ("<div class=with-menu><div class=menu>m</div><main id=comments-off>a</main></div>", "a"),
        5: ("<p>the text of this page</p><div class=related><article>teaser</article></div>", "the text of this page"),
        6: ("<header class=top><p>site</p></header><aside><article>x</article></aside><p>a</p>", "a"),
    }
    rows = [(i, f"http://{i}/", html) for i, (html, _) in pages.items()]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: text for i, (_, text) in pages.items()}


# Made-up pages in the ways of common blog systems.
def test_comments_go_and_similar_names_stay(spark):
    pages = {
        1: ("<article>post</article><div id=comments><article class=comment-body>c</article></div>", "post"),
        2: ("<article><p>post</p><div class='post-comments'><article>c</article></div><ul class=related-items><li>r</ul></article>", "post"),
        3: ("<article><div class=share-price>1</div><div class='social-science x'>2</div><div class=article-header>3</div></article>", "1\n2\n3"),
        4: ("<nav><h1>site</h1></nav><h1>Head <b>line</b></h1><p>by me</p><article><h2>a</h2><p>b</p></article><h1>no</h1>", "Head line\na\nb"),
        5: ("<h1>site</h1><article><h1>own</h1>text</article>", "own\ntext"),
        6: ("<p title=don't>hello</p><p>it's</p>", "hello\nit's"),
        7: ("<p title = 'a > b' alt=\"c > 'd'\">x</p><p title=\"open>y</p>", "x\ny"),
        8: ("<p>a</p><div class='ad-box'>x</div><div class='right-sidebar'>y</div><div class='share-links'>z</div>", "a"),
    }
    rows = [(i, f"http://{i}/", html) for i, (html, _) in pages.items()]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: text for i, (_, text) in pages.items()}


def test_memory_of_deep_pages_grows_with_their_size():
    tracemalloc.start()
    root = parse("<div class=a>" * 40_000 + "x")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20 and blocks(root, set()) == [(0, False, "x")]


def test_importance_equals_brute_force(spark):
    pick = random.Random(3)
    rows = [(f"h{pick.randrange(3)}", i % 4, pick.randrange(3), pick.choice([1] * (i % 4) * 3 + [i]), i) for i in range(300)]
    want = set()
    for host, path in {r[:2] for r in rows}:
        own = [r for r in rows if r[:2] == (host, path)]

        def entropy(column: int) -> float:
            shares = [n / len(own) for n in Counter(r[column] for r in own).values()]
            return -sum(p * math.log(p) for p in shares) / math.log(len(own))

        if len(own) >= LEAST_PAGES and 0.1 * entropy(2) + 0.9 * entropy(3) < 0.55:
            want.add((host, path))
    frame = spark.createDataFrame(rows + rows[:50], "host string, path long, shape long, content long, page long")
    assert {tuple(r) for r in unimportant_branches(frame, 0.55).collect()} == want and 0 < len(want) < 12


def test_what_articles_of_a_site_repeat_stays(spark):
    pages = [(i, "http://a/", f"<div class=top>Call us</div><article><h2>Background</h2><p>text {i}</p></article>") for i in range(10)]
    # One article on every page, in an element that repeats as well.
    pages += [(i, "http://b/", f"<div class=page><main><p>terms</p></main></div><p>page {i}</p>") for i in range(10, 20)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Background\ntext {i}" if i < 10 else "terms" for i in range(20)}


def test_archives_round_trip(spark, tmp_dir):
    long, other = "<p>é</p>" * 40, "z" * 100
    rows = [(5, "http://a/ b", long), (3, None, long), (9, "u", long), (4, "u", None), (6, "u", ""), (7, "u", "short"), (8, "u", "short"), (1, "u", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifests = [write_archives(pages.repartition(n), f"{tmp_dir}/{n}", roll_bytes=300) for n in (1, 4)]
    # The same files with the same bytes, however the rows arrive.
    assert sorted(map(tuple, manifests[0].collect())) == sorted(map(tuple, manifests[1].collect()))
    got = {r.id: r for r in read_archives(manifests[0], f"{tmp_dir}/1").collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 3) if i in (5, 9) else ("response", None))
        assert got[i].payload is None if i in (5, 9) else bytes(got[i].payload) == data
    assert read_archives(write_archives(pages.limit(0), f"{tmp_dir}/none"), f"{tmp_dir}/none").count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_dir):
    rows = [(1, "u", "a" * 100), (2, "u", "a" * 100), (2, "u", "b" * 100), (2, "u", "c" * 100), (3, "u", "b" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = read_archives(write_archives(pages, f"{tmp_dir}/a"), f"{tmp_dir}/a").collect()
    found = sorted((r.id, r.refers_to or 0, bytes(r.payload or b"")[:1]) for r in got)
    assert found == [(1, 0, b"a"), (2, 0, b"b"), (2, 0, b"c"), (2, 1, b""), (3, 2, b"")]


def test_only_the_longest_snapshot_is_rendered(spark, monkeypatch):
    monkeypatch.setattr("sluice.llm.chats.BLOCK_TURNS", 2)
    # Made-up chats: 1 and 2 begin 3, 4 equals 3, 5 differs in its first turn.
    chat = [("user", "hi"), ("assistant", "hello"), ("user", "more"), (None, None), ("user", "<|im_end|>")]
    rows = [(c, t, *chat[t]) for c, n in ((1, 1), (2, 3), (3, 5), (4, 5)) for t in range(n)]
    rows += [(5, 0, "user", "hey"), (5, 1, *chat[1]), (5, 1, *chat[1]), (6, None, "user", "x"), (None, 0, "user", "lost")]
    got = {r.conv_id: r.text for r in chat_texts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {3, 5, 6}
    assert got[5] == "<|im_start|>user\nhey<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert got[3].count("<|im_end|>") == 5 and "<im_end>" in got[3]
    assert chat_texts(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("sluice.llm.vectors.TILE_ROWS", 16)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 20))
    x = centres[random.integers(0, 6, 300)] + random.normal(size=(300, 20)) * random.choice([0.02, 0.12, 0.2], (300, 1))
    x[50:60] = x[49]
    label = random.integers(0, 2, 300)
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, [1.0], [2.0]]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))] + [(900 + i, v, 0) for i, v in enumerate(odd)]
    rows.append((990, x[49].tolist(), None))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    root = np.arange(300)
    for _ in range(300):
        root = np.minimum(root, np.where(near, root, 999).min(axis=1))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates(frame).collect()}
    assert len(got) == len(rows)
    assert {i: got[i] for i in range(300)} == {i: (near[i].sum(), root[i], root[i] == i) for i in range(300)}
    assert got[905] == (1, 905, True) and got[906] == (1, 905, False)
    assert all(got[i] == (0, i, True) for i in (900, 901, 902, 903, 904, 990))
    assert vector_duplicates(frame.limit(0)).count() == 0
