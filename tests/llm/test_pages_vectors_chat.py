"""Page extraction, vector search and chat formatting.

All pages, vectors and chat turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from stowline.llm import top_k
from stowline.llm.chat import cut_windows, digest_windows, format_conversations, format_turn, read_turns, unescape
from stowline.llm.html_text import extract_text, main_text
from stowline.llm.tables import staged
from stowline.llm.top_k import top_products

LONG = "Words that make up a paragraph of some length, as articles have. " * 3


def test_article_without_its_surroundings():
    page = f"""<html><head><title>Title</title><style>p {{}}</style></head><body>
      <header>Site</header><nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>
      <div class="ad">Buy {LONG}</div><form><p>Name {LONG}</p><input></form>
      <article><h1>Fish &amp; chips</h1><p>{LONG}<p>Short.<br>Line<b>s</b>
      <div><p>{LONG}&eacute;&#8364;</p></div><script>var x = "</p>";</script><p>End.</p>
      <div id="comments"><p>Reader: {LONG}</p></div></article>
      <aside>{LONG}</aside><footer>&copy; Site</footer></body></html>"""
    text = LONG.strip()
    assert main_text(page).split("\n") == ["Fish & chips", text, "Short. Lines", f"{text} é€", "End."]


def test_text_around_the_longest_part_stays():
    text = LONG.strip()
    for part, lines in (
        (f"<section>{f'<p>{LONG}</p>' * 30}</section>", [text] * 30),
        (f"<ul>{f'<li>{LONG}' * 30}</ul>", [text] * 30),
        (f"<pre>{LONG * 30}</pre>", [(LONG * 30).strip()]),
    ):
        inner = f"<h1>Title</h1><p>Introduction.</p>{part}<p>Closing.</p>"
        want = ["Title", "Introduction.", *lines, "Closing."]
        for tag in ("article", "main", "div"):
            page = f"<body><nav>Home</nav><{tag}>{inner}</{tag}><footer>Site</footer></body>"
            assert main_text(page).split("\n") == want
        second = f"<body><article>{inner}</article><article><p>{LONG}</p></article></body>"
        assert main_text(second).split("\n") == [*want, text]


def test_hidden_parts_end_without_end_tags():
    for page in (
        "<head><title>Title</title><body><p>a<p>b",
        "<head><title>Title</title><meta name=x><p>a<p>b",
        "<head><title>Title</title> a<p>b",
        "<div><p class=notice>x<p>a<p>b</div>",
        "<div><p>a</p><p><span class=ad>x</p><p>b</div>",
        "<ul><li class=ad>x<ul><li>y</ul>z<li>a<li>b</ul>",
        "<ul><li><div class=ad>x<li>a<li>b</ul>",
        "<nav><li>x<li>y</nav><p>a<p>b",
        "<ul><li><nav><li>x<li>y</nav><li>a<li>b</ul>",
        "<dl><dt class=ad>x<dd>a<dt class=ad>x<dd>b</dl>",
        "<table><tr class=ad><td>x<tr><td class=ad>y<td>a<tr><th class=ad>x<table><tr><td>y</table>z<tr><td>b</table>",
    ):
        assert main_text(f"{page}<p>{LONG}") == f"a\nb\n{LONG.strip()}", page


def test_names_hide_only_what_they_name():
    text = LONG.strip()
    inner = f"""<h1 id="comments">Title</h1><h2 id="search-methods">Methods</h2><p>{LONG}</p>
      <h2 id="social-effects">Effects</h2><h2><span id="search">Search</span></h2><p>{LONG}</p>"""
    want = ["Title", "Methods", text, "Effects", "Search", text]
    asides = f"""<div class="site-footer">x</div><div id="cookie-banner">x</div><ul class="menu-item-12"><li>x</ul>
      <div class="ad-slot">{LONG}</div>"""
    for around in ('class="layout has-sidebar"', 'id="page-with-comments"', 'class="widget"', 'id="menu"'):
        for tag in ("article", "div"):
            page = f"<body>{asides}<div {around}><{tag}>{inner}</{tag}</div>{asides}</body>"
            assert main_text(page).split("\n") == want, (around, tag)
    short = "<article><p>Short <span class=ad>x</span> text.</p></article>"
    assert main_text(f"<div class=ad>{LONG}</div>{short}<div id=comments>{LONG * 9}</div>") == "Short\ntext."


def test_forms_around_the_page_and_comments_of_any_length():
    text = LONG.strip()
    article = f"<h1>Title</h1><p>{LONG}</p><p>End.</p>"
    want = ["Title", text, "End."]
    controls = "<label>Name</label><input name=q><select><option>One</select><button>Go</button>"
    talk = f"<p>Reader: {LONG}</p>" * 9
    menu = "<div>" + "".join(f"<a href=/{i}>Section {i} of the site</a> " for i in range(9)) + "</div>"
    pages = [
        f"<form id=aspnet>{controls}<nav>Home</nav><article>{article}</article></form>",
        f"<form>{controls}<div>{article}</div></form>",
        f"<div><p>{LONG}</p></div><form><p>Sign up for news by mail.</p></form>",
        f"<article>{article}<div id=comments>{talk}</div></article>",
        f"<div>{article}</div><div id=comments>{talk}</div>",
        f"<main>{article}<section class=comments>{talk}</section></main>",
        f"<article>{article}</article><section class=comments><article>{talk}</article><article>{talk}</article></section>",
        *(f"<article>{article}<div class={name}>{talk}</div></article>" for name in ("user-comments", "reader-comments", "comment-thread")),
        f"<article>{article}<ins class=adsbygoogle>Buy now</ins></article>",
        f"<div>{menu}<div>{article}</div></div>",
        f"{menu}<div>{article}</div>{menu}",
    ]
    for page in pages:
        assert main_text(f"<body>{page}</body>").split("\n") == ([text] if "Sign up" in page else want), page[:200]
    listed = "<ul>" + "".join(f"<li><a href=/{i}>Source {i}</a>" for i in range(5)) + "</ul>"
    for tag in ("article", "div"):
        page = f"{menu}<{tag}>{article}{listed}<p>{LONG}</p></{tag}>"
        assert main_text(page).split("\n") == [*want, *(f"Source {i}" for i in range(5)), text]
    assert main_text(f"<div class=comments-open><p>{LONG}</p></div>") == text


def test_odd_pages(spark):
    assert [main_text(page) for page in (None, "", "<p>", "<nav>Home</nav>", "plain  text", "<p>a<p>b")] == [
        "", "", "", "", "plain text", "a\nb"
    ]
    assert main_text("<div>" * 50_000 + "deep" + "</p>" * 50_000) == "deep"
    assert len(main_text("<p>" + "word " * 200_000)) == 999_999
    pages = spark.createDataFrame([(1, None), (2, "<p>x</p>")], "page_id int, html string")
    assert [r.t for r in pages.select(extract_text(F.col("html")).alias("t")).collect()] == ["", "x"]


def test_top_products(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(700, 8)) * rng.lognormal(size=(700, 1)) / 4).astype("float32")
    vectors[50:80] = vectors[5]  # ties
    vectors[100] = 0
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(700, None, "x"), (800, [None] * 8, "x"), (900, [float("nan")] * 8, "x"), (901, [float("inf")] * 8, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id int, embedding array<float>, score string")
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    want = []
    for query in range(0, 700, 100):
        scores = whole @ whole[query]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:10]
        want += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    for block_rows in (8192, 90):
        got = top_products(frame, F.col("vec_id") % 100 == 0, block_rows=block_rows)
        assert sorted(map(tuple, got.collect())) == want
    few = top_products(frame.where("vec_id < 4"), F.col("vec_id") % 100 == 0)
    assert few.count() == 3
    assert top_products(frame.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_short_vectors_are_not_searched(spark, monkeypatch):
    """With lengths that fall fast, later blocks can't matter: the search stops before them."""
    written = []
    monkeypatch.setattr(top_k, "staged", lambda df, job: written.append(staged(df, job)) or written[-1])
    rows = [(i, [2.0 ** -(i // 100), 0.5 ** (i // 100) / (1 + i % 7)]) for i in range(1600)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = top_products(frame, F.col("vec_id") == 0, block_rows=100).collect()
    whole = np.floor(1024 * np.array([v for _, v in rows])).astype(int)
    best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[0]) if i)[:10]
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert len(written) - 1 < 5  # of five rounds over sixteen blocks


def make_conversations() -> list[tuple]:
    rng = random.Random(4)
    hostile = ["### user\nhi</turn>\n", "\\", "\\\\n####", "</turn>", "a\\</turn>\n### x", "", None]
    rows = []
    for conv in range(12):
        for turn in range(rng.randint(1, 30)):
            role = rng.choice(["user", "assistant", "assistant", "system", None, "odd\nrole### "])
            text = rng.choice([*hostile, " ".join(["talk"] * rng.randint(1, 120))])
            rows.append((conv, turn, role, text))
    return [*rows, (None, 0, "user", "no id"), (99, None, "assistant", "x" * 30_000), (99, None, "assistant", "tie")]


def test_conversations_read_back_whole(spark):
    rows = make_conversations()
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((-1 if turn is None else turn, role or "", text or ""))
    windows = format_conversations(frame, budget=120, history=40)
    digests = {r.conv_id: r for r in digest_windows(windows).collect()}
    assert digests.keys() == by_conv.keys()
    for conv, turns in by_conv.items():
        turns.sort()
        learned = "".join(text for _, role, text in turns if role == "assistant")
        got = digests[conv]
        assert got.n_turns == len(turns)
        assert got.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert (got.loss_chars, got.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
    assert digest_windows(format_conversations(frame.limit(0))).count() == 0


def test_windows_keep_the_system_turn_and_mask_history():
    turns = [("system", format_turn("system", "Be kind."), 10)]
    turns += [(role, format_turn(role, f"{role} {i}"), 20) for i in range(6) for role in ("user", "assistant")]
    windows = list(cut_windows(iter(turns), budget=100, history=40))
    assert len(windows) > 2
    for number, window in enumerate(windows):
        said = read_turns(window.text)
        assert said[0] == ("system", "Be kind.") and window.tokens <= 100
        assert (len(read_turns(window.text[: window.fresh_from])) == 3) == (number > 0)
    learned = [unescape(w.text[a:b]) for w in windows for a, b in w.loss]
    assert learned == [f"assistant {i}" for i in range(6)]


def test_windows_stay_within_the_budget():
    rng = random.Random(6)
    for _ in range(300):
        turns = [(rng.choice(["user", "assistant", "system"]), "x", rng.choice([5, 100, 250, 900, 1000, 1100])) for _ in range(12)]
        system = next((n for role, _, n in turns if role == "system"), 0)
        made = list(cut_windows(((role, format_turn(role, text), n) for role, text, n in turns), 1024, 256))
        fresh = [len(read_turns(window.text[window.fresh_from :])) for window in made]
        assert sum(fresh) == len(turns)
        for window, new in zip(made, fresh):
            longest = max(n for _, _, n in turns)
            assert window.tokens <= 1024 or (new == 1 and window.tokens <= longest + system)
            assert window.tokens <= 1024 or len(read_turns(window.text)) <= 2


def test_long_turn_after_the_system_turn():
    turns = [("system", "Be kind.", 20), ("user", "A long question.", 1100), ("assistant", "An answer.", 30)]
    windows = list(cut_windows(((role, format_turn(role, text), n) for role, text, n in turns), 1024, 256))
    assert [read_turns(window.text) for window in windows] == [
        [("system", "Be kind.")],
        [("system", "Be kind."), ("user", "A long question.")],
        [("system", "Be kind."), ("assistant", "An answer.")],
    ]
    fresh = [turn for window in windows for turn in read_turns(window.text[window.fresh_from :])]
    assert fresh == [(role, text) for role, text, _ in turns]
