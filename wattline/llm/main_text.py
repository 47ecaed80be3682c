"""The main text of web pages, found by composite text density.

A page becomes a tree of elements.  Each element's density is its characters per tag, lowered
where many of them are in links.  The element whose children have the greatest sum of densities
holds the core of the article.  The sparsest step from there up to the body is the threshold that
the other parts of the page have to reach.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from math import e, inf, log

import pyarrow as pa
from pyspark.sql import DataFrame

from wattline.llm.text_columns import add_from_text

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold text of an article, however short it is.
TEXT = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre ul ol dl table figure".split())
#: Unlinked characters per tag from which a container counts as text on any page.
TEXT_DENSITY = 20
#: An opening tag of the first kind ends an open element of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Elements outside an article.
OUTSIDE = frozenset("nav footer aside button dialog menu".split())
#: Texts of a form's controls.
LABELS = frozenset("label legend option optgroup datalist output".split())
#: Words in class, id or role that mark parts of a page outside its article, or the layout around it.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments disqus replies "
    "share sharing social related newsletter subscribe pagination pager complementary contentinfo".split()
)
#: Words that only place or group such a part: "cookie-banner-wrapper" is one, "share-price" is not.
LAYOUT_NAMES = frozenset(
    "area article articles bar block body bottom box btn button buttons col column container content entry footer form global "
    "group header icon icons inner item items js layout left link links list main module news outer page panel post posts "
    "primary region right row section secondary site slot stories story thread title toolbar top unit widget wrap wrapper".split()
)
WORDS = re.compile(r"[A-Z]*[a-z]+|[A-Z]+")
#: Elements whose names tell of a paragraph's style or subject, not of its place on the page.
PARAGRAPHS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())


class Element:
    __slots__ = ("tag", "parent", "outside", "marked", "in_link", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, outside: bool, marked: bool = False):
        self.tag, self.parent, self.outside, self.marked = tag, parent, outside, marked
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.chars = self.link_chars = self.link_tags = self.tags = 0
        self.density = self.total = 0.0


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by newlines; empty if the page has none.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and comments are
    left out.  A form, or an element with a name like "sidebar", stays if it is wrapped around the
    article or most of the page's text; a form's labels do not.  Names like "share-price", and
    those of paragraphs and headings, leave nothing out.  White space within a block becomes
    one space.
    """
    elements, pieces = _parse(html)
    _leave_out_marked(elements)
    root = elements[0]
    for element in reversed(elements):
        if element.outside:
            continue
        if element.parent:
            parent = element.parent
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + element.in_link
    for element in elements[1:]:
        if not element.outside:
            element.density = _density(element, root.link_chars / max(root.chars, 1))
            element.parent.total += element.density
    inside = [x for x in elements if not x.outside]
    article = max(inside, key=lambda x: x.total)
    path = [article]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min((x.density for x in path[:-1]), default=0.0)

    # An <article> or <main> around the core is kept whole.  Of the elements further out, only
    # the parts are kept that are text themselves.
    whole = max((i for i, x in enumerate(path) if x.tag in ("article", "main")), default=0)
    kept, loose = {path[whole]}, set(path[whole + 1 :])
    for element in elements:
        parent = element.parent
        if element.outside or element in loose or element in kept:
            continue
        if parent in kept:
            kept.add(element)
        elif parent in loose and element.tag in INLINE:
            loose.add(element)
        elif element.density >= threshold or (parent in loose and _is_text(element)):
            kept.add(element)
    blocks, unlinked = defaultdict(list), Counter()
    for element, block, text in pieces:
        if element in kept or element in loose:
            blocks[block].append(text)
            size = inf if element in kept else sum(map(str.isalnum, text))
            unlinked[block] += -size if element in loose and element.in_link else size
    lines = (" ".join(unescape("".join(b)).split()) for n, b in blocks.items() if unlinked[n] > 0)
    return "\n".join(line for line in lines if line)


def _leave_out_marked(elements: list[Element]) -> None:
    """Put marked elements outside, except those around the article or most of its unlinked text.

    On a page without an <article> or <main>, that is most of the page's unlinked text.
    """
    if not any(x.marked for x in elements):
        return
    root = elements[0]
    own = {x: x.chars - x.link_chars for x in elements}
    held, unmarked = dict(own), dict(own)
    for element in reversed(elements[1:]):
        held[element.parent] += held[element]
        unmarked[element.parent] += 0 if element.marked else unmarked[element]

    tagged = [x for x in elements if x.tag in ("article", "main") and not x.outside and not x.marked]
    article = max(tagged, key=lambda x: (x.tag == "main", held[x]), default=root)
    around = [article]
    while around[-1].parent:
        around.append(around[-1].parent)
    if article.tag == "article" and any(x.marked for x in around) and held[article] < unmarked[root]:
        # Longer text stands elsewhere: this is a teaser or a reply.
        article, around = root, [root]

    within = {article}
    for element in elements:
        if element.parent in within:
            within.add(element)
    for element in reversed(elements[1:]):
        most = element in within and 2 * own[element] > held[article]
        if element.marked and element.tag not in ("article", "main") and element not in around and not most:
            element.outside = True
        else:
            own[element.parent] += own[element]
    for element in elements[1:]:
        element.outside |= element.parent.outside


def _is_text(element: Element) -> bool:
    """Whether a part beside the article's core is text: mostly unlinked, and not a scatter of tags."""
    plain = element.chars - element.link_chars
    return plain > element.link_chars and (element.tag in TEXT or plain >= TEXT_DENSITY * (element.tags + 1))


def _density(element: Element, page_links: float) -> float:
    """Composite text density: characters per tag, scaled down by the share of links."""
    chars, links = element.chars, element.link_chars
    base = log(chars * links / max(chars - links, 1) + page_links * chars + e)
    plain = chars / max(links, 1) * (element.tags + 1) / max(element.link_tags + element.in_link, 1)
    return chars / (element.tags + 1) * log(max(plain, 1)) / max(log(base), 1) if chars else 0.0


def _parse(html: str) -> tuple[list[Element], list[tuple[Element, int, str]]]:
    """All elements, parents first, and the text pieces with their element and block number."""
    here = Element("", None, False)
    elements, pieces = [here], []
    opened: Counter[str] = Counter()
    block, at = 0, 0

    def close(names: set[str], within_block: bool = False) -> None:
        nonlocal here
        if not any(opened[n] for n in names):
            return
        found = here
        while found.parent and found.tag not in names:
            if within_block and found.tag not in INLINE:
                return
            found = found.parent
        while found.parent:
            opened[here.tag] -= 1
            done, here = here, here.parent
            if done is found:
                break

    def add(text: str) -> None:
        if text and not here.outside:
            pieces.append((here, block, text))
            size = len(text.strip())
            here.chars += size
            here.link_chars += size if here.in_link else 0

    # After the last ">" no tag can end, so what looks like one is text; a comment runs to the end.
    closed = html.rfind(">") + 1
    html = html[:closed] + html[closed:].partition("<!--")[0].replace("<", "&lt;")
    for markup in MARKUP.finditer(html):
        add(html[at : markup.start()])
        at = markup.end()
        if not (tag := markup["tag"]):
            continue
        tag = tag.lower()
        if tag == "br":
            add("\n")
            continue
        if tag not in INLINE:
            block += 1
        if markup["end"]:
            close({tag}, tag in INLINE)
        else:
            if tag not in INLINE:
                close({"p"} | ENDS.get(tag, set())) if tag not in ENDS else close(ENDS[tag])
            if tag not in VOID:
                outside = here.outside or tag in OUTSIDE or (tag == "header" and not opened["article"])
                here = Element(tag, here, outside, not outside and _marked(tag, markup["attributes"], opened))
                elements.append(here)
                opened[tag] += 1
    add(html[at:])
    return elements, pieces


def _marked(tag: str, attributes: str, opened: Counter[str]) -> bool:
    if tag == "form" or (tag in LABELS and opened["form"]):
        return True
    if tag in ("html", "body") or tag in PARAGRAPHS or not attributes:
        return False
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).split()
    parts = [{w.lower() for w in WORDS.findall(name)} for name in names]
    return any(words & OUTSIDE_NAMES and words <= OUTSIDE_NAMES | LAYOUT_NAMES for words in parts)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every page; a null page has an empty text.

    An input column named ``text`` is replaced.
    """
    return add_from_text(pages, "html", {"text": ("string", pa.string())}, lambda: lambda html: (main_text(html.decode()),))
