"""Blocks of odd markup, held-out accuracy on sample layouts, and extraction of real pages."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from hidrored.llm.html_text import BlockField, extract_text, features, main_text, train
from hidrored.llm.page_blocks import page_blocks
from hidrored.llm.sample_pages import labelled_pages


@pytest.fixture(scope="module")
def field():
    return train(labelled_pages(800))


def test_blocks():
    page = ("<body>a &amp; b&nbsp;<i>c</i>\n <p>one<br>two<p>three<script>if (a</p>b) x</script>"
            "<!-- no --><ul><li>x<li><a href=/>y</a></ul></p> tail &copy; <b>open")
    found = page_blocks(page)
    assert [b.text for b in found] == ["a & b c", "one two", "three", "x", "y", "tail © open"]
    assert [b.ancestors for b in found][1:4] == [("body", "p"), ("body", "p"), ("body", "ul", "li")]
    assert [round(b.linked) for b in found] == [0, 0, 0, 0, 1, 0]
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p>") == []
    assert len(page_blocks("<div>" * 3000 + "deep")) == 1


def test_formulas_stay_in_their_sentence():
    formula = ("<math><semantics><mrow><mi>x</mi><mo>=</mo><apply><mn>2</mn></apply></mrow>"
               "<annotation encoding='application/x-tex'>x=2 tex</annotation></semantics></math>")
    found = page_blocks(f"<p>So {formula} holds.</p><p>Open <math><mi>y</p><p>next</p><div>last")
    assert [b.text for b in found] == ["So x=2 holds.", "Open y", "next", "last"]
    assert found[0].ancestors == ("p",)


# Made-up pages around one article.
ARTICLE = ("<h1>Rain fills the dams</h1><p>After weeks of drought the dams are filling again, the "
           "utility said.</p><h3>Outlook</h3><p>Levels rose by a tenth.</p>")
LINKS = "<ul><li><a href=/>Home</a></li><li><a href=/a>News</a></li><li><a href=/b>Contact</a></li></ul>"
LAYOUTS = {
    "comments in the article": '<article>%s<section class="comments"><p>Nice post, thank you.</p>'
                               "</section></article>",
    "reply box behind a post": '<div class="post">%s</div><h3>Leave a reply</h3><form><label>Name</label>'
                               "<input><button>Send</button></form>",
    "table layout": f"<table><tr><td>Menu{LINKS}</td><td>%s</td></tr></table>",
    "table layout with a last line": f"<table><tr><td><b>Menu</b><br>{LINKS}</td><td>%s</td></tr><tr>"
                                     "<td colspan=2>© 2020 Water News</td></tr></table>",
    "comments known by their title": "<article>%s<h3>Comments</h3><p>I saw this too.</p><p>So did I, on "
                                     "my way home.</p></article>",
    "classes of the body": '<body class="post has-sidebar comments-open"><div id="content">%s</div>'
                           f'<div id="sidebar"><h3>Popular</h3>{LINKS}</div></body>',
    "page in a form": f'<form id="page"><div class="nav">{LINKS}</div><div id="main-content">%s</div>'
                      '<div class="footer">© Water News</div></form>',
    "divisions without names": f"<div>{LINKS}</div><div>%s</div><div>© 2020 Water News</div>",
    "comments marked up as articles": '<main>%s<article class="comment"><div class="content"><p>Good '
                                      "news for all of us.</p></div></article></main>",
    "advert at the end": '<div class="story">%s<div class="ad-slot"><p>Buy a new tap today.</p></div></div>',
    "cookie notice": '<div class="cookie-consent"><p>We use cookies to improve this site for you.</p>'
                     "<button>Accept</button></div><main>%s</main>",
    "related articles": '<article>%s<aside class="related"><h3>Related</h3><article><p>More rain is '
                        "expected next week.</p></article></aside></article>",
    "content beside a sidebar": '<div class="content with-sidebar"><div class="post-content">%s</div></div>',
    "bare article": "%s",
    "links to share": '<section class="story">%s<div class="share-buttons">Share this <a href=/>Mail</a>'
                      "</div></section>",
    "title in another language": "<article>%s</article><h2>Kommentare</h2><ol><li>Das freut mich sehr."
                                 "</li></ol>",
    "path to the page": '<div class="breadcrumbs"><a href=/>Home</a> / News</div><div role="main">%s</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_hand_written_layouts(field, layout):
    want = re.sub("<[^>]*>", "", re.sub("(?<=.)<(?:p|h3)>", "\n\n", ARTICLE))
    assert main_text(LAYOUTS[layout] % ARTICLE, field) == want


def test_own_header_of_an_article(field):
    page = ('<header class="site-header"><a href=/>Water News</a></header><article><header><h1>Rain</h1>'
            '</header><div class="entry-content"><p>The dams are filling again.</p></div>'
            '<footer class="entry-footer">Filed under: water</footer></article>')
    assert main_text(page, field) == "Rain\n\nThe dams are filling again."


def test_best_labelling_against_all_labellings():
    rng = np.random.default_rng(3)
    for page in labelled_pages(40, seed=5):
        blocks = page_blocks(page)[:9]
        found = {f for b in blocks for f in features(b)}
        field = BlockField(dict(zip(sorted(found), rng.normal(size=len(found)).tolist())), rng.normal(size=(2, 2)))
        odds = [sum(field.weights[f] for f in features(b)) for b in blocks]

        def score(labels):
            return (sum(o for o, inside in zip(odds, labels) if inside)
                    + sum(field.pairs[a, b] for a, b in zip(labels, labels[1:])))
        # Blocks with equal features can leave several labellings equally good.
        best = max(map(score, product((0, 1), repeat=len(blocks))))
        assert score([int(label) for label in field.labels(blocks)]) == pytest.approx(best, abs=1e-9)


def test_held_out_layouts(field):
    right = total = 0
    for page in labelled_pages(300, seed=2):
        blocks = page_blocks(page)
        right += sum(a == b.main for a, b in zip(field.labels(blocks), blocks, strict=True))
        total += len(blocks)
    assert right / total > 0.99


def test_pages(spark, sf001, field):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r["page_id"]: r["text"] for r in extract_text(pages, field).collect()}
    for row in pages.collect():
        article = re.search("<article>(.*)</article>", row["html"], re.S)[1]
        parts = re.split("</?(?:p|h1)>", article)
        parts = [" ".join(html.unescape(re.sub("<[^>]*>", " ", p)).split()) for p in parts]
        assert got[row["page_id"]] == "\n\n".join(p for p in parts if p)


def test_odd_pages(spark, field):
    rows = [(1, None, None), (None, "u", ""), (2, "u", "just text"), (3, "u", "<nav><a>m</a></nav>"),
            (4, "u", "<article><p>é &lt;b&gt;</p>" + "<p>w</p>" * 3000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows],
                                  "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages, field).collect()}
    assert (got[1], got[None], got[3]) == ("", "", "")
    assert got[4] == "é <b>" + "\n\nw" * 3000
    assert extract_text(pages.limit(0), field).count() == 0
    assert main_text(None, field) == ""
