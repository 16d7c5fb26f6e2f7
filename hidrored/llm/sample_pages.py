"""Labelled pages in common site layouts, to train text extraction.

Every page is put together at random from headers, menus, notices, adverts, sidebars, forms,
comments and footers around an article. Some pages name their parts, others lay them out in
bare tables and divisions. The words are random letters, but for the titles of side parts, so that
little else than structure can be learned.
"""

from __future__ import annotations

import random

from hidrored.llm.page_blocks import LABEL

ARTICLES = ['article', 'main', 'div class="content"', 'div id="main-content"', 'div class="post"',
            'section class="story"', 'div class="article-body"', 'div class="entry-content"',
            'div role="main"', 'article class="post"']
MENUS = ['nav', 'div class="menu"', 'div id="nav"', 'ul class="navigation"', 'div class="topbar"',
         'div class="breadcrumb"', 'nav class="main-menu"']
HEADERS = ['header', 'div id="header"', 'div class="masthead"', 'header class="site-header"']
NOTICES = ['div class="cookie-notice"', 'div id="banner"', 'div class="notice"', 'div role="alert"',
           'div class="newsletter-popup"', 'div class="consent"', 'p class="notice"']
ADVERTS = ['div class="ad"', 'div class="advert"', 'div class="sponsored"', 'div id="ads"',
           'aside class="promo"', 'div class="ad-banner"', 'p class="ad"']
SIDEBARS = ['aside', 'div class="sidebar"', 'div id="sidebar"', 'section class="related"',
            'div class="widget"', 'div class="share"']
COMMENTS = ['section id="comments"', 'div class="comments"', 'div class="comment-list"',
            'ol class="comments"', 'div id="disqus"']
FOOTERS = ['footer', 'div id="footer"', 'div class="copyright"', 'footer class="site-footer"']

BARE = ['div', 'div class="col"', 'section', 'td']
SIDE_HEADINGS = ['Menu', 'Navigation', 'Related', 'Share this', 'Newsletter', 'Login']
COMMENT_HEADINGS = ['Comments', '3 comments', 'Leave a reply', 'Leave a comment', 'Replies']


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """``count`` pages whose elements carry the label of their text."""
    return [_page(random.Random(f"{seed}/{i}")) for i in range(count)]


def _words(rng: random.Random, most: int) -> str:
    words = ["".join(rng.choices("aeinorst", k=rng.randint(1, 9)))
             for _ in range(rng.randint(1, most))]
    return " ".join(words).capitalize() + rng.choice(["", ".", ".", "!"])


def _element(opening: str, content: str, main: int | None = None) -> str:
    label = "" if main is None else f' {LABEL}="{main}"'
    return f"<{opening}{label}>{content}</{opening.split()[0]}>"


def _links(rng: random.Random) -> str:
    items = [f'<a href="/">{_words(rng, 3)}</a>' for _ in range(rng.randint(2, 8))]
    if rng.random() < 0.3:
        return " ".join(items)
    return "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>"


def _aside(rng: random.Random, kinds: list[str], main: int | None = 0) -> str:
    content = rng.choice([_links(rng), _words(rng, 40), f"<p>{_words(rng, 40)}</p>",
                          f"<h3>{_words(rng, 4)}</h3><p>{_words(rng, 30)}</p>"])
    return _element(rng.choice(kinds), content, main)


def _reply(rng: random.Random) -> str:
    """A reply box whose title stands outside the form."""
    return _element("h3", rng.choice(COMMENT_HEADINGS), 0) + _form(rng)


def _form(rng: random.Random) -> str:
    return _element("form", f"<p>{_words(rng, 12)}</p><label>{_words(rng, 2)}</label><input>"
                            f"<button>{_words(rng, 2)}</button>", 0)


def _comments(rng: random.Random) -> str:
    title = _element(rng.choice(["h2", "h3", "h4"]), rng.choice(COMMENT_HEADINGS), 0)
    texts = [_words(rng, 60) for _ in range(rng.randint(1, 5))]
    if rng.random() < 0.3:  # comments that only their title tells from the article
        return title + "".join(_element("p", text, 0) for text in texts)
    body = rng.choice(['p', 'div class="content"', 'div class="comment-body"'])
    each = [_element('div class="comment"', f"<b>{_words(rng, 2)}</b>" + _element(body, text))
            for text in texts]
    plain = rng.random() < 0.3
    return _element(rng.choice(COMMENTS), title + "".join(
        _element("p", text) for text in texts) if plain else title + "".join(each), 0)


def _paragraph(rng: random.Random) -> str:
    text = _words(rng, rng.choice([3, 20, 120]))
    kind = rng.random()
    if kind < 0.65:
        return f"<p>{text}</p>" if rng.random() < 0.8 else f"<p><b>{text}<br>"
    if kind < 0.75:
        return _element(rng.choice(["h2", "h3", "h4"]), _words(rng, 8))
    if kind < 0.85:
        return "<ul>" + "".join(f"<li>{_words(rng, 15)}</li>" for _ in range(3)) + "</ul>"
    if kind < 0.9:
        return f"<table><tr><td>{_words(rng, 4)}</td><td>{_words(rng, 4)}</td></tr></table>"
    if kind < 0.95:
        return f'<p>{text} <a href="/">{_words(rng, 4)}</a> {_words(rng, 20)}</p>'
    return f"<blockquote>{text}</blockquote>"


def _bare_page(rng: random.Random, article: str) -> str:
    """A page whose parts have no telling names, side by side in table cells or divisions."""
    kind = rng.choice(BARE)
    side = [_element(kind, rng.choice(["", f"<h3>{rng.choice(SIDE_HEADINGS)}</h3>",
                                       f"{rng.choice(SIDE_HEADINGS)} "]) + _links(rng), 0)
            for _ in range(rng.randint(1, 2))]
    parts = [side[0], _element(kind, article, 1), *side[1:]]
    if kind == "td":
        parts = ["<table><tr>", *parts, "</tr></table>"]
    end = _element(rng.choice(["p", "div"]), f"© {_words(rng, 5)}", 0) if rng.random() < 0.6 else ""
    return f"<html><body>{''.join(parts)}{end}</body></html>"


def _page(rng: random.Random) -> str:
    maybe = lambda chance, make, *args: make(rng, *args) if rng.random() < chance else ""
    inside = [_paragraph(rng) for _ in range(rng.randint(1, 14))]
    for make, args in ((_aside, (SIDEBARS,)), (_aside, (ADVERTS,)), (_form, ())):
        if rng.random() < 0.15:
            inside.insert(rng.randint(0, len(inside)), make(rng, *args))
    if rng.random() < 0.25:
        inside.append(rng.choice([_comments, _reply])(rng))
    title = f"<h1>{_words(rng, 10)}</h1>" if rng.random() < 0.8 else ""
    if rng.random() < 0.15:
        title = _element("header", title + f"<p>{_words(rng, 6)}</p>")
    if rng.random() < 0.15:
        inside.append(_element("footer", _words(rng, 12), 0))
    if rng.random() < 0.25:
        return _bare_page(rng, title + "".join(inside))
    article = _element(rng.choice(ARTICLES), title + "".join(inside), 1)
    before = [maybe(0.4, _aside, HEADERS), maybe(0.8, _aside, MENUS), maybe(0.3, _aside, NOTICES),
              maybe(0.4, _aside, ADVERTS), maybe(0.3, _aside, SIDEBARS)]
    after = [maybe(0.3, _comments), maybe(0.3, _aside, SIDEBARS), maybe(0.2, _form), maybe(0.2, _reply),
             maybe(0.3, _aside, ADVERTS), maybe(0.8, _aside, FOOTERS), maybe(0.1, _aside, NOTICES)]
    body = "".join(before) + article + "".join(after)
    if rng.random() < 0.3:
        body = _element(rng.choice(['div class="wrapper"', 'form id="page"']), body)
    return f"<html><head><title>{_words(rng, 8)}</title></head><body>{body}</body></html>"
