"""Main text of made-up pages."""

from __future__ import annotations

import random
from collections import Counter

from lexicart.llm import html_text as ht


def texts(spark, pages):
    rows = [(i, f"http://a.example.com/{i}", html) for i, html in enumerate(pages)]
    out = ht.extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in out.orderBy("page_id").collect()]


def page(i, body, extra=""):
    return (
        f"<!DOCTYPE html><html><head><title>t{i}</title><style>p{{}}</style><script>var a='</p>';</script></head><body>"
        f"<nav><ul><li><a href='/{i}'>menu {i}</a></ul></nav><div class='top-notice'>We use cookies {i}</div>"
        f"<div id=wrap><div>Daily Herald</div><article>{body}</article>{extra}</div>"
        f"<div class=comments><p>reader {i} says</p></div><form><p>mail</p></form><footer>&copy; {i}</footer>"
    )


def test_markup_references_and_white_space():
    html = "<p>a<b>b</b> &amp;&nbsp;\n c<br>d<p>e&lt;f<ul><li>one<li>two</ul>g <!-- x > y --><i title='>'>h</i><p hidden>no</p> 1 < 2"
    assert ht.main_text(html) == "ab & c d e<f one two g h 1 < 2"
    assert ht.main_text(None) == ht.main_text("") == ht.main_text("<nav>x") == ""
    assert ht.main_text("<" * 20000 + "a" + "<a '" * 3000).startswith("<")
    assert ht.main_text("<div>" * 20000 + "deep") == "deep"


def test_layout_classes_do_not_hide_the_article():
    for html in (
        "<div class='content with-sidebar'><p>Text</p><div class=sidebar>no</div></div>",
        "<div class='post has-comments'><p>Text</p><div id=comments><article class=comment>no</article></div></div>",
        "<div class='page sidebar-right'><article><p>Text</p></article><div class='widget'>no</div></div>",
        "<p class='share-price'>Text</p>", "<p><span class='search'>Text</span></p>",
        "<div class='header'>no</div><p>Text", "<div class='main wrapper'><header>no</header><p>Text</div>",
        "<main><header>Text</header></main><header>no</header>",
        "<div class='social share'>no</div><p>Text", "<div class='comments'>no <p>no</div>Text",
    ):
        assert ht.main_text(html) == "Text", html


def test_constant_nodes_are_template_and_varying_slots_content(spark):
    pages = [page(i, f"<h1>Head {i}</h1><p>Text {i} of many words here<p>By our staff<p><b>More {i}</p>") for i in range(6)]
    assert texts(spark, pages) == [f"Head {i} Text {i} of many words here More {i}" for i in range(6)]


def test_text_beside_the_longest_container_stays(spark):
    long = " ".join(["word"] * 200)
    pages = [page(i, f"<h1>Head {i}</h1><div class=body><p>{long} {i}</div><section>End {i}</section>") for i in range(7)]
    pages.append(page(7, "<h1>Head 7</h1><ul>" + "".join(f"<li>item {n} {long}" for n in range(50)) + "</ul><p>After the list"))
    pages.append(page(8, "<p>Before a short list<ul><li>one</ul><table><tr><td>cell</table>"))
    got = texts(spark, pages)
    assert got[:7] == [f"Head {i} {long} {i} End {i}" for i in range(7)]
    assert got[7] == "Head 7 " + " ".join(f"item {n} {long}" for n in range(50)) + " After the list"
    assert got[8] == "Before a short list one cell"


def test_copies_of_pages_do_not_hide_the_template(spark):
    pages = [page(i % 6, f"<p>Story {i % 6}<p>By our staff") for i in range(60)]
    assert texts(spark, pages) == [f"Story {i % 6}" for i in range(60)]
    # Copies of one page alone do not make its text a template.
    assert texts(spark, [page(1, "<p>Story")] * 20 + [page(2, "<p>Other")]) == ["Daily Herald Story"] * 20 + ["Daily Herald Other"]


def test_every_page_has_a_row(spark):
    rows = [(i, f"http://a.example.com/{i}", page(i, f"<p>Story {i} goes on")) for i in range(12)]
    rows += [(20, None, "<p>no host"), (21, "http://b.example.com", None), (22, "x", ""), (0, rows[0][1], rows[0][2])]
    data = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {(r["page_id"], r["url"]): r["text"] for r in ht.extract_pages(spark, data).collect()}
    assert got == {(i, u): f"Story {i} goes on" if i < 12 else "no host" if i == 20 else "" for i, u, _ in rows}
    assert ht.extract_pages(spark, data).count() == len(rows)
    assert ht.extract_pages(spark, data.limit(0)).count() == 0


def test_alignment_is_worth_what_trying_all_pairings_finds():
    rng = random.Random(4)

    def tree(depth):
        element = ht.Element(rng.choice("aab"), rng.choice("xy"), Counter(rng.sample("123", rng.randrange(2))))
        element.children = [tree(depth - 1) for _ in range(rng.randrange(4) if depth else 0)]
        return element

    def best(a, b):
        return ht.likeness(a, b) and ht.likeness(a, b) + best_rows(a.children, b.children)

    def best_rows(a, b):
        if not a or not b:
            return 0
        return max(best_rows(a[1:], b), best_rows(a, b[1:]), best(a[0], b[0]) + best_rows(a[1:], b[1:]))

    for _ in range(200):
        a, b = tree(3), tree(3)
        b.tag = a.tag
        pairs = ht.align(a, b)
        assert sum(ht.likeness(*pair) for pair in pairs) == best(a, b)
        assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs)


def test_constant_texts_keep_their_slot_where_pages_differ_in_shape(spark):
    rng = random.Random(1)
    pages, want = [], []
    for i in range(30):
        before, after = ([f"{side} {i} {n}" for n in range(rng.randrange(1, 6))] for side in ("before", "after"))
        part = "<div class='box'><p>Weather today</div>" if i % 2 else ""
        body = "".join(f"<p>{t}" for t in [*before, "By our staff", *after])
        pages.append(f"<div id='story-{'abcdefgh'[i % 8]}'>{part}<h1>Head {i}</h1>{body}</div><div>Printed in Oslo</div>")
        # A text on half of the pages is no template.
        want.append(" ".join([*(["Weather today"] if part else []), f"Head {i}", *before, *after]))
    assert texts(spark, pages) == want


def test_long_and_deep_pages_are_aligned(spark):
    pages = [page(i, f"<p>Story {i}<p>By our staff") for i in range(40)]
    pages += [page(40, "".join(f"<p>item {n}" for n in range(9000))), "<div>" * 5000 + "deep"]
    got = texts(spark, pages)
    assert got[:40] == [f"Story {i}" for i in range(40)] and got[41] == "deep"
    assert got[40] == " ".join(f"item {n}" for n in range(9000))
