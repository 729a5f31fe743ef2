"""Main text of web pages by tree scoring.

A page becomes a tree of elements with its text in blocks.  Menus, headers,
footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are dropped by their tags, roles and class names.  Every paragraph
left passes points for its length and commas to the elements around it, the
farther the fewer, and an element's points are discounted by its share of
link text.  The best element is kept, widened to the article around it.  Outside
an article its siblings are kept too if they hold paragraphs and few links,
or score well themselves.

Blocks keep the page's order.  Within a block white space becomes one space;
blocks are joined by an empty line.

Defined results: a NULL, empty or text-free page gives an empty text.  Cut-off
and badly nested markup is read as far as it goes.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
DROPPED = frozenset("""aside button canvas datalist dialog footer form head iframe input map menu nav noscript
    object script select style svg template textarea title""".split())
#: Elements that belong to the line they stand in; all others start a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Paragraph-like elements, which pass points on but are no containers.
PARAGRAPHS = frozenset("p pre blockquote li dd dt td th h1 h2 h3 h4 h5 h6 figcaption".split())
#: An open element of the first kind ends where one of the second kind starts.
CLOSED_BY = {
    "p": frozenset("""address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6
        header hr main menu nav ol p pre section table ul""".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
#: Words in class, id or role that mark text beside the article.
BESIDE = frozenset("""ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo promoted promotion recommended related
    reply replies respond search share sharing shoutbox sidebar signup social sponsor sponsored subscribe
    subscription toolbar widget""".split())
COMMENTS = frozenset("comment comments disqus replies respond".split())
#: Words that make such a name speak of the content or of the page's layout.
NOT_BESIDE = frozenset("article content entry has main no post story with".split())
#: Elements whose text is no text of the page and does not end a block.
SILENT = frozenset("script style template".split())
_NAMES = re.compile(r"[a-z]+|[A-Z][a-z]*")
_COMMAS = re.compile("[,،、，]")

MIN_PARAGRAPH = 25
#: Siblings of the best element with more links than the second share need the first share of its score.
SIBLING_SHARE = 0.2
LINK_SHARE = 0.25


def named_beside(attrs: list[tuple[str, str | None]], words: frozenset[str] = BESIDE) -> bool:
    """Whether a class, id or role names something beside the article."""
    for name in " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).split():
        parts = {n.lower() for n in _NAMES.findall(name)}
        if parts & words and not parts & NOT_BESIDE or parts & COMMENTS:
            return True
    return False


class Element:
    __slots__ = ("tag", "parent", "beside", "points", "text", "links")

    def __init__(self, tag: str, parent: Element | None, beside: bool = False):
        self.tag, self.parent, self.beside = tag, parent, beside
        self.points, self.text, self.links = 0.0, 0, 0

    def around(self):
        """This element and those around it, from the inside."""
        at = self
        while at is not None:
            yield at
            at = at.parent


class PageReader(HTMLParser):
    """Collects the blocks of a page: text, innermost element, length of link text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.open_tags: dict[str, int] = {}
        self.blocks: list[tuple[str, Element, int]] = []
        self.parts: list[str] = []
        self.link_length = 0
        self.holder = self.root

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.holder, min(self.link_length, len(text))))
        self.parts, self.link_length = [], 0

    def leave(self, element: Element) -> None:
        """Closes ``element`` and all that is open inside it."""
        while True:
            left, self.at = self.at, self.at.parent
            self.open_tags[left.tag] -= 1
            if left is element:
                return

    def innermost(self, tags) -> Element | None:
        """The innermost open element of these tags."""
        if not any(self.open_tags.get(t) for t in tags):
            return None
        return next(e for e in self.at.around() if e.tag in tags)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE and tag != "a":
            return
        if tag not in INLINE and tag not in SILENT:
            self.end_block()
            for open_tag, closers in CLOSED_BY.items():
                if tag in closers and (element := self.innermost((open_tag,))):
                    limit = self.innermost(("ul", "ol", "dl", "table")) if open_tag != "p" else None
                    if limit is None or element in self._inside(limit):
                        self.leave(element)
        if tag in VOID or tag == "html" or tag == "body" and self.open_tags.get("body"):
            return
        if tag == "a" and (link := self.innermost(("a",))):
            self.leave(link)
        if tag in ("body", "main", "a"):
            beside = False
        elif tag == "article":
            beside = named_beside(attrs, COMMENTS)
        elif self.innermost(("article", "main")):  # an article's own header is part of it
            beside = tag in DROPPED or named_beside(attrs)
        else:
            beside = tag in DROPPED or tag == "header" or named_beside(attrs, BESIDE | {"header"})
        self.at = Element(tag, self.at, beside)
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def _inside(self, limit: Element) -> list[Element]:
        inside = []
        for e in self.at.around():
            if e is limit:
                break
            inside.append(e)
        return inside

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # "/>" closes nothing in HTML

    def handle_endtag(self, tag):
        if tag in INLINE and tag != "a":
            return
        if tag not in INLINE and tag not in SILENT:
            self.end_block()
        if tag in ("html", "body") or not (element := self.innermost((tag,))):
            return
        self.leave(element)

    def handle_data(self, data):
        if self.at.tag in SILENT:
            return
        if not self.parts or not self.parts[-1]:
            self.holder = next(e for e in self.at.around() if e.tag != "a")
        self.parts.append(data)
        if self.open_tags.get("a"):
            self.link_length += len(data.strip())


def main_blocks(blocks: list[tuple[str, Element, int]]) -> list[str]:
    """The texts of the blocks that belong to the best container and its good siblings."""
    articles = {id(e) for _, holder, _ in blocks for e in holder.around() if e.tag in ("article", "main")}

    def is_beside(holder: Element) -> bool:
        """Inside an element marked as beside the article (one that holds an article is not)."""
        return any(e.beside and (e.tag in DROPPED or id(e) not in holds_article) for e in holder.around())

    holds_article = {id(a) for _, h, _ in blocks for e in h.around() if id(e) in articles and not e.beside
                     for a in (e.parent.around() if e.parent else ())}
    blocks = [b for b in blocks if not is_beside(b[1])]
    containers: dict[int, Element] = {}
    for least in (MIN_PARAGRAPH, 1):  # short paragraphs count where there are no others
        for text, holder, links in blocks:
            inside = [e for e in holder.around() if e.tag not in PARAGRAPHS and e.tag != "a"]
            for e in inside:
                if least == MIN_PARAGRAPH:
                    e.text += len(text)
                    e.links += links
            if len(text) < least:
                continue
            points = 1 + len(_COMMAS.findall(text)) + min(len(text) / 100, 3)
            for level, e in enumerate(inside):
                e.points += points / (1, 2)[level] if level < 2 else points / (3 * level)
                containers[id(e)] = e
        if containers:
            break
    if not containers:
        return []
    value = {k: e.points * (1 - e.links / max(e.text, 1)) for k, e in containers.items()}
    best = max(containers.values(), key=lambda e: value[id(e)])
    around = list(best.around())
    for tag in ("article", "main"):  # what stands in the main part beside an article is not the article's
        if outer := [e for e in around if e.tag == tag]:
            best = outer[-1]
            break
    kept = {id(best)}
    if best.tag not in ("article", "main"):
        enough = max(1.0, SIBLING_SHARE * value[id(best)])
        kept |= {k for k, e in containers.items() if e.parent is best.parent and value[k] >= enough}
        for text, holder, links in blocks:  # paragraphs beside the best container, however few, but no lists of links
            sibling = next((e for e in holder.around() if e.parent is best.parent), None)
            if sibling is None or holder.tag not in PARAGRAPHS and len(text) < MIN_PARAGRAPH:
                continue
            if sibling.tag in PARAGRAPHS:
                if links < LINK_SHARE * len(text):
                    kept.add(id(holder))
            elif sibling.links < LINK_SHARE * sibling.text:
                kept.add(id(sibling))
    return [text for text, holder, _ in blocks if any(id(e) in kept for e in holder.around())]


def extract_text(html: str | None) -> str:
    """The main text of one page."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return "\n\n".join(main_blocks(reader.blocks))


def main_text(html: Column | str) -> Column:
    """The main text of a column of pages."""

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([extract_text(page.as_py()) for page in column], pa.string())

    extract.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.coalesce(F.arrow_udf(extract, "string")(html), F.lit(""))
