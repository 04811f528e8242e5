"""Operators on pages, URLs, vectors, licences and pieces on small made-up rows that hold odd cases."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shelfwise.llm import licenses, neighbours, pages, sentence_pieces, urls


def test_main_text_of_marked_articles(spark):
    body = ("<nav><a>Home</a></nav><div class='ad top'>Buy</div><article><h1>A &amp; B</h1><p>One  <b>two</b>\n three<p>Four"
            "<script>var x = '</p>';</script><aside>See also</aside><div id=comments><p>First!</div><br></article><footer>&copy;</footer>")
    rows = [(1, "http://a.example/1", body), (2, None, None), (3, "http://a.example/3", ""), (1, "http://a.example/1", body)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [
        (1, "A & B\nOne two three\nFour"), (1, "A & B\nOne two three\nFour"), (2, ""), (3, "")]


def test_text_around_articles_loses_what_repeats(spark):
    common = "<p>read more of our best stories every single day here</p>"
    stories = [" ".join(f"word{i}-{k}" for k in range(12)) for i in range(5)]
    rows = [(i, f"http://b.example/{i}", f"<body>{common}<p>{story}</p>{common}</body>") for i, story in enumerate(stories)]
    rows.append((9, "http://c.example/9", f"<body>{common}</body>"))
    found = {r["page_id"]: r["text"] for r in
             pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(5)] == stories
    assert found[9] == "read more of our best stories every single day here"


def test_wrappers_of_articles_are_no_furniture():
    article = "<article class='post has-sidebar'><p>Story</p></article>"
    for page in (f"<body class='has-sidebar'>{article}</body>", f"<div class='content no-sidebar'><div>{article}</div></div>",
                 f"<form id=page>{article}</form>", f"<main id=nav-target>{article}</main>"):
        page += "<div class=sidebar><div>Menu</div></div><div id=comments><article>First!</article></div>"
        assert pages.assemble(page, {}) == "Story"
    assert pages.assemble("<body class='has-sidebar'><p>Story</p>", {0: ["Story"]}) == "Story"
    assert pages.streams("<body class='has-sidebar'><p>Story</p>") == [[(pages.BODY, "Story")]]


def test_unmarked_articles_stay_whole(spark):
    menu = "<p>Home</p><p>News from all over the world today</p>"
    shared = "the minister said on Monday that"
    stories = [f"In town {i} {shared} road {i} would be closed for {i + 2} weeks because of works" for i in range(6)]
    rows = [(i, f"http://d.example/{i}", f"<body>{menu}<p>{story}</p></body>") for i, story in enumerate(stories)]
    stories.append("one two three four five six")  # made of parts of others
    rows.append((6, "http://d.example/6", f"<body>{menu}<p>{stories[6]}</p></body>"))
    rows += [(20 + i, f"http://d.example/{20 + i}", f"<body>{menu}<p>{part} and then something {i} else happened</p></body>")
             for i, part in enumerate(["one two three four five", "two three four five six"])]
    rows += [(10, "http://d.example/10", rows[0][2]), (11, "http://d.example/11", f"<body>{menu}<p>{stories[1]}</p><p>Print</p></body>")]
    found = {r["page_id"]: r["text"] for r in
             pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(7)] == stories
    assert found[10] == stories[0] and found[11] == stories[1] + "\nPrint"


def test_url_rules_and_mined_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    cases = [("http://X.example.net/en/1?q", "x.example.net", "/en/1", "example.net/en/", "allow"),
             ("https://example.net", "example.net", "", None, "allow"), ("ftp://a.net/en/", "a.net", "/en/", "net/", "block"),
             ("http://b.org/fr/#x", "b.org", "/fr/", "org/fr/", "allow"), ("http://notnet/", "notnet", "/", None, "allow"),
             (None, "", "", None, "allow"), ("no scheme/net/", "", "", None, "allow"),
             ("http://cheap.example.com/pills/7", "cheap.example.com", "/pills/7", None, "block"),
             ("http://cheap.example.com/news/7", "cheap.example.com", "/news/7", None, "allow")]
    found = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    labelled = [(f"http://cheap.example.com/{'pills' if i % 2 else 'news'}/{i}", i % 2 == 1) for i in range(80)]
    judged = urls.judge(found, rules, spark.createDataFrame(labelled, "url string, blocked boolean"))
    assert [tuple(r) for r in judged.orderBy("page_id").collect()] == [(i, *c[1:]) for i, c in enumerate(cases)]
    unlabelled = urls.judge(found, rules, spark.createDataFrame([], "url string, blocked boolean"))
    assert unlabelled.where("rule IS NULL AND verdict = 'block'").count() == 0


def test_rules_do_not_depend_on_the_number_of_urls(spark):
    bad = [(["bad", "example"], True)] * 25 + [(["pills", "shop", "example"], True)] * 25
    fine = [(["pills", "example"], False), (["shop", "example"], False)] * 40
    for others in (0, 60_000):
        more = spark.range(others).select(F.array(F.lit("example"), F.lit("other")).alias("tokens"), F.lit(False).alias("blocked"))
        rules = urls.mine_rules(spark.createDataFrame(bad + fine, "tokens array<string>, blocked boolean").unionByName(more))
        found = {frozenset(r["tokens"]) for r in rules.collect()}
        assert {frozenset(["bad"]), frozenset(["pills", "shop"])} <= found
        assert all({"bad"} <= tokens or {"pills", "shop"} <= tokens for tokens in found)


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(4000, 16)) * draw.uniform(0.5, 2, (4000, 1)) + 3 * draw.normal(size=(20, 16))[draw.integers(0, 20, 4000)]
    vectors[1000:2000] = vectors[1000]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, []), (5040, [0.0] * 16), (5060, [float("nan")] * 16), (5080, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 4000, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        true = np.lexsort((np.arange(4000), -score.round(9)))[:10]
        hits += len(set(true.tolist()) & {i for i, _ in found[q]})
        assert len(found[q]) == 10 and all(abs(s - vectors[i] @ vectors[q]) < 1e-9 for i, s in found[q])
    assert set(found) == set(range(0, 4000, 20)) and hits / 2000 >= 0.9
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_license_statements(spark):
    mit = licenses.TEMPLATES["MIT"].replace("merge, publish,", "merge or publish").replace("\n", "  ")
    texts = [None, "", "No rights here.", "Intro. Licensed under the  APACHE License, Version 2.0. End", f"Copyright X\n{mit}\nThat is all.",
             "All rights reserved.\nText\nAll rights reserved."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("*", licenses.licenses().alias("found")).collect()
    assert [[s["license"] for s in r["found"]] for r in sorted(rows, key=lambda r: r["doc_id"])] == [
        [], [], [], ["Apache-2.0 statement"], ["MIT"], ["All rights reserved"] * 2]
    apache = next(r for r in rows if r["doc_id"] == 3)
    assert apache["text"][apache["found"][0]["start"]:apache["found"][0]["end"]] == "Licensed under the  APACHE License, Version 2.0"


def test_similar_licenses_are_told_apart():
    scan = licenses.Scanner(licenses.TEMPLATES, licenses.MIN_COVERAGE).scan
    for text, name in {
            "Released under the BSD License.": "BSD statement", "Licensed under the MIT License.": "MIT statement",
            "Licensed under CC BY 4.0.": "CC-BY-4.0 statement", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0 statement",
            "Licensed under CC BY 2.5.": None, "Released under the Zlib License.": None,
            "Licensed under the Apache License, Version 1.1.": None, "Released under CC0 1.0.": "CC0-1.0 release",
            "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 statement",
            "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0 statement",
            "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0 statement",
            "This work is licensed under the GNU Lesser General Public License, version 2.": None}.items():
        assert [hit[0] for hit in scan(f"Some words before. {text} And a few more after it.")] == [name] * (name is not None), text
    for name, text in licenses.TEMPLATES.items():
        assert [hit[:2] for hit in scan(text.replace("{", "").replace("}", ""))] == [(name, 1.0)]


def test_pieces_equal_the_library_and_decode_back(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", " two  spaces ", "Line\nfeed\tand tab", "Größe naïve 漢字 😀", "a" * 500, "unbelievable internationalisation"]
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = table.withColumn("ids", sentence_pieces.encode("text", model)).withColumn("back", sentence_pieces.decode("ids", model)).collect()
    for r in rows:
        assert r["back"] == r["text"] and r["ids"] == (None if r["text"] is None else plain.encode(r["text"]))


def test_pieces_of_many_and_of_very_long_words():
    """A batch with runs of blanks, whose pieces rank last, and a word of a million letters."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    letters = np.random.default_rng(5).choice(list("etaoinshr"), 1_000_000)
    words = ["".join(letters[i:i + 3 + i % 11]) for i in range(0, 900_000, 15)]
    texts = ["".join(letters), " ".join(words), "\n\n".join(words[:999]), " ".join(words[::-1]), "\0 null", None, ""]
    texts += [f"a{' ' * n}b{' ' * n}漢{' ' * n}" for n in range(1, 60)]
    pieces = sentence_pieces.pieces(model)
    ids = pieces.encode(pa.array(texts))
    assert ids.to_pylist() == [None if text is None else plain.encode(text) for text in texts]
    assert pieces.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("html, text", [
    ("<article><p>One<p class=ad>Buy<p>Two three<p>Four</article>", "One\nTwo three\nFour"),
    ("<article><ul><li>a<li class=ad>Buy <ul><li>x</ul><li>b</ul>after</article>", "a\nb\nafter"),
    ("<article><div><p class=ad>Buy</div>Then more</article>", "Then more"),
    ("<article><a title=don't>Link</a> it's <b>here</b></article>", "Link it's here"),
    ("<article><a title=\"a>b\" href='x>y'>Link</a> text</article>", "Link text"),
])
def test_html_as_authors_write_it(html, text):
    assert pages.assemble(html, {}) == text


def test_short_blocks_of_a_host_are_no_text(spark):
    body = "<body><div>Home News Sport</div><p>Story number {0} is told in words that only {0} has {0} times.</p><div>(c) 2020 Us</div></body>"
    rows = [(i, f"https://a.example/{i}", body.format(f"w{i}")) for i in range(4)]
    rows += [(9, None, None), (9, None, None), (10, "https://b.example/", body.format("long " * 50_000))]
    made_up = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS kept", "2 AS page", "3 AS host")
    found = {r["page_id"]: r["text"] for r in pages.main_text(made_up).collect()}
    assert [found[i] for i in range(4)] == [f"Story number w{i} is told in words that only w{i} has w{i} times." for i in range(4)]
    assert found[9] == "" and len(found[10]) > 500_000
    assert pages.main_text(made_up.limit(0)).count() == 0
