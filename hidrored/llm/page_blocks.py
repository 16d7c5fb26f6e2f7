"""Leaf blocks of an HTML page: runs of text between block elements, with their ancestors."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements that run on within a line of text; every other element begins and ends a block.
INLINE = frozenset("a abbr annotation annotation-xml b bdi bdo big br cite code data del dfn em font i "
                   "img ins kbd label mark math q s samp small span strike strong sub sup time tt u "
                   "var wbr".split())
#: Elements without content, and elements whose content is not text of the page.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT = frozenset("script style template noscript svg textarea select object iframe annotation "
                   "annotation-xml".split())
#: Elements that keep their meaning after an unclosed formula; others in a formula are parts of
#: it, whose text runs on within the line.
LAYOUT = frozenset("address article aside blockquote body center dd details div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p "
                   "pre section summary table tbody td tfoot th thead tr ul".split())
PAGE = INLINE | VOID | SILENT | LAYOUT
#: An open element of the first kind ends where one of the second begins.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
               "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Elements that such an end does not reach beyond.
LIMITS = frozenset("ul ol dl table body article section div".split())

#: Elements whose text is judged together: a menu is known by its links, an article by its length.
ROOMS = frozenset("body div section article main aside nav header footer form fieldset details table "
                  "td th ul ol dl".split())
#: Parts of a page, by the tags and the words of classes, ids and roles that announce them. Where
#: several fit an element, the first counts.
PARTS = {word: part for part, words in {
    "comments": "comment comments commentlist disqus replies reply respond responses",
    "advert": "ad ads adsense advert adverts advertisement promo promoted sponsor sponsored",
    "notice": "alert banner consent cookie cookies gdpr modal newsletter notice paywall popup subscribe",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination topbar",
    "sidebar": "aside complementary recommended related share sharing sidebar social trending widget",
    "footer": "colophon contentinfo copyright footer",
    "header": "header masthead",
    "form": "form login search signup",
    "article": "article content entry main post story",
}.items() for word in words.split()}
ORDER = list(dict.fromkeys(PARTS.values()))
#: Words like "has-sidebar" describe the layout around an element, not the element.
AROUND = re.compile(r"\b(?:has|no|with|without)[-_][a-z_-]+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Short texts with one of these words are titles of readers' comments or of other side parts.
COMMENT_TITLES = frozenset("comment comments reply replies responses kommentar kommentare commentaire "
                           "commentaires comentario comentarios".split())
SIDE_TITLES = COMMENT_TITLES | frozenset("advertisement copyright login menu navigation newsletter "
                                         "related share subscribe".split())

#: Marks the blocks of labelled pages: "1" on the element of the main text, "0" on others in it.
LABEL = "data-main"


@dataclass(slots=True)
class Room:
    """An element of ``ROOMS``: the room around it, its text and the text in links (characters,
    inner rooms included), and whether a title of readers' comments was the last heading."""

    outer: int
    size: int = 0
    linked: int = 0
    comments: bool = False


@dataclass(slots=True)
class Block:
    """Text of a block, the tags around it, the page part it is in, the share of its text in
    links, and on labelled pages whether it is main text.

    ``part`` is that of the innermost telling element; "beside" is text in no part of a page that
    has an article elsewhere. ``size`` and ``crowd`` are the text length and the share of links
    of its room, ``comments`` tells that it follows a title of readers' comments.
    """

    text: str
    ancestors: tuple[str, ...]
    part: str
    linked: float
    comments: bool
    main: bool
    room: int
    size: int = 0
    crowd: float = 0.0


@dataclass(slots=True)
class _Open:
    tag: str
    part: str
    in_article: bool
    room: int
    main: bool


def part_of(tag: str, names: list[str]) -> str:
    """The page part that an element's tag, classes, id and role announce, or an empty string."""
    if tag in ("html", "body"):
        return ""
    found = {PARTS[word] for word in (tag, *names) if word in PARTS}
    return min(found, key=ORDER.index) if found else ""


def title_words(text: str) -> set[str]:
    """The words of a text short enough to be the title of a page part."""
    words = re.findall(r"[^\W\d_]+", text.lower()) if len(text) < 40 else []
    return set(words) if len(words) <= 3 else set()


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Open] = []
        self.rooms = [Room(-1)]
        self.pieces: list[str] = []
        self.linked = 0
        self.silent = 0
        self.formulas = 0

    def close_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            inner = self.open[-1] if self.open else _Open("", "", False, 0, False)
            tags = tuple(o.tag for o in self.open if o.tag not in INLINE)
            room = self.rooms[inner.room]
            if tags and tags[-1] in HEADINGS:
                room.comments = bool(title_words(text) & COMMENT_TITLES)
            linked = min(self.linked, len(text))
            room.size += len(text)
            room.linked += linked
            part = f"{inner.part} in article" if inner.in_article else inner.part
            self.blocks.append(Block(text, tags, part, linked / len(text), room.comments,
                                     inner.main, inner.room))
        self.pieces, self.linked = [], 0

    def close_to(self, place: int) -> None:
        self.silent -= sum(o.tag in SILENT for o in self.open[place:])
        self.formulas -= sum(o.tag == "math" for o in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.formulas and tag not in PAGE:
            return
        if tag not in INLINE:
            self.close_block()
            for place in range(len(self.open) - 1, -1, -1):
                other = self.open[place].tag
                if other == "p" or tag in ENDS_BEFORE.get(other, ()):
                    self.close_to(place)
                    break
                if other in LIMITS:
                    break
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        around = self.open[-1] if self.open else _Open("", "", False, 0, False)
        names, main = [], around.main
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names += re.split(r"[^a-z]+", AROUND.sub(" ", value.lower()))
            elif name == LABEL:
                main = value == "1"
        part, in_article, room = around.part, around.in_article, around.room
        found = "" if tag in INLINE else part_of(tag, names)
        if found == "article":
            # Comments, adverts and side parts often name their own text "content".
            if part in ("", "form") or tag == "main":
                part, in_article = found, False
        elif found and found != part:
            part, in_article = found, in_article or part == "article"
        if tag in ROOMS:
            self.rooms.append(Room(room, comments=self.rooms[room].comments))
            room = len(self.rooms) - 1
        self.open.append(_Open(tag, part, in_article, room, main))
        self.silent += tag in SILENT
        self.formulas += tag == "math"

    def handle_endtag(self, tag: str) -> None:
        if self.formulas and tag not in PAGE:
            return
        if tag not in INLINE:
            self.close_block()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place].tag == tag:
                self.close_to(place)
                break
            if tag in INLINE and self.open[place].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            if any(o.tag == "a" for o in self.open[-3:]):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """All blocks with text, in page order; white space within a block is one space."""
    parser = _Parser()
    parser.feed(html or "")
    parser.close()
    parser.close_block()
    rooms, blocks = parser.rooms, parser.blocks
    for room in reversed(rooms[1:]):
        rooms[room.outer].size += room.size
        rooms[room.outer].linked += room.linked
    has_article = any(b.part == "article" for b in blocks)
    for block in blocks:
        room = rooms[block.room]
        block.size, block.crowd = room.size, room.linked / room.size
        block.part = block.part or ("beside" if has_article else "none")
    return blocks
