"""Main text of web pages by block rules in two passes.

Menus, forms, notices, adverts, comments and the like are left out by their elements and names. The other text
is cut into blocks at block elements. The first pass decides what can be decided alone: a block made of links is
boilerplate, a long block with enough stop words is text. In a page of another language, where no long block has
enough of them, long blocks with few links are text. The second pass gives every undecided block, mostly short lines and
headings, the label of its nearest decided neighbour; with none in the page it counts as text. Inside an article, text
is what is expected: a short line is left out only between two link lines, and a linked heading or a long linked
sentence is not a menu.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its my not of on or she so that the their
them there they this to was we were what which who will with you your
aber als am auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im ist mit
nach nicht noch nur oder sich sie sind so um und von vor war wie wird zu zum zur über
au aux avec ce cette dans de des du elle en est et il ils je la le les leur lui mais ne nous ou par pas plus pour
que qui sa se ses son sont sur un une vous à
al como con del el ella ellos era esta este fue ha hay la las lo los me más muy no nos o para pero por que se sin su
sus también un una y ya
""".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
#: Elements that are left out with all they hold, and may lack their end tag.
CONTAINER = re.compile(r"<(/?)(noscript|template|select|svg)\b[^>]*>", re.I)
CONTAINERS = frozenset("head noscript template select svg".split())
HEAD_ELEMENTS = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: Elements of running text, at which a container without an end tag is over.
TEXT_ELEMENTS = frozenset("""article blockquote body center div dl h1 h2 h3 h4 h5 h6 header main ol p pre section table
ul""".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr br""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open paragraph.
BREAKS = TEXT_ELEMENTS | frozenset("address aside details fieldset figure footer form hr li menu nav pre td tr".split())
#: Elements that hold an article, whatever their names say.
PAGE_ELEMENTS = frozenset("html body main article".split())
#: Elements, and words of class, id and role names, that never hold an article's text.
OUTSIDE_ELEMENTS = frozenset("nav footer aside form button menu dialog".split())
OUTSIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsored sponsor promo banner cookie cookies
consent gdpr notice notices alert popup modal nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary
footer contentinfo comment comments respond disqus share sharing social related recommended newsletter subscribe
pagination pager widget""".split())
#: Words that say where or how large such an element is, as in site-footer.
PLACES = frozenset("""site main top bottom left right global primary secondary list area box bar container wrapper section
block inner outer content item text links""".split())
#: Bytes of a long block. Scripts that write words with fewer characters use more bytes for each.
LONG = 70
LINKS = 0.5
#: From this share on, a block in an article is a link and nothing else.
WHOLLY = 0.95
STOPS = 0.08


def _names(attributes: str, wanted: frozenset[str]) -> bool:
    """Whether a class, id or role consists of wanted words, places and numbers; has-sidebar is not a sidebar."""
    for name in " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split():
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if words & wanted and words <= wanted | PLACES:
            return True
    return False


def _outside(name: str, attributes: str, in_article: bool) -> bool:
    if name in PAGE_ELEMENTS:
        return False
    if name in OUTSIDE_ELEMENTS or name == "header" and not in_article:
        return True
    return bool(attributes) and (_names(attributes, OUTSIDE_NAMES) or not in_article and name not in HEADINGS
                                 and _names(attributes, frozenset(["header"])))


def _container_ends(page: str) -> dict[int, int]:
    """Where each container that has an end tag ends, by its start."""
    ends: dict[int, int] = {}
    started: dict[str, list[int]] = {}
    for tag in CONTAINER.finditer(page):
        name = tag[2].lower()
        starts = started.setdefault(name, [])
        if tag[1]:
            if starts:
                ends[starts.pop()] = tag.end()
        elif name == "svg" and tag[0].endswith("/>"):
            ends[tag.start()] = tag.end()
        else:
            if name in ("select", "noscript"):  # these do not nest: the one before was never closed
                starts.clear()
            starts.append(tag.start())
    return ends


def blocks(page: str) -> list[tuple[str, float, bool]]:
    """Text, share of linked characters and whether it stands in an article, for each block in page order."""
    found: list[tuple[str, float, bool]] = []
    open_: list[tuple[str, bool]] = []  # element, whether it is outside the article's text
    parts: list[str] = []
    linked = hidden = articles = links = headings = 0
    standing: Counter = Counter()  # open elements by name
    ends = _container_ends(page)
    container: int | None = None  # place in open_ of a head, or of a container without an end tag

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, linked / len(text), articles > 0))
        parts, linked = [], 0

    def leave(depth: int) -> None:
        nonlocal hidden, articles, links, headings, container
        for name, outside in open_[depth:]:
            standing[name] -= 1
            headings -= name in HEADINGS
            hidden -= outside
            articles -= name in ("article", "main")
            links -= name == "a"
        del open_[depth:]
        if container is not None and depth <= container:
            container = None

    def enter(name: str, outside: bool) -> None:
        nonlocal hidden, articles, links, headings
        open_.append((name, outside))
        standing[name] += 1
        hidden += outside
        articles += name in ("article", "main")
        links += name == "a"
        headings += name in HEADINGS

    def opened(name: str, above: int = 0) -> int | None:
        """Place of the innermost open element of this name, from ``above`` on. What lies inside it is closed next."""
        if not standing[name]:
            return None
        return next((i for i in range(len(open_) - 1, above - 1, -1) if open_[i][0] == name), None)

    def ends_container(name: str) -> bool:
        if open_[container][0] == "head":
            return name == "body" or open_[-1][0] in ("head", "title") and name not in HEAD_ELEMENTS
        return name in TEXT_ELEMENTS

    at = 0
    while tag := TOKEN.search(page, at):
        text = page[at:tag.start()]
        at = ends.get(tag.start(), tag.end())
        if container is not None and open_[-1][0] == "head" and text.strip():
            leave(container)  # text cannot stand in a head
        if text and not hidden:
            parts.append(text)
            linked += len(text) if links and not (headings and articles) else 0
        if tag[3] is None or tag.start() in ends:
            continue
        name = tag[3].lower()
        if container is not None and not tag[2]:
            if ends_container(name):
                leave(container)
            else:
                if name not in EMPTY and not tag[4].endswith("/"):
                    enter(name, False)
                continue
        if container is not None or name in CONTAINERS:
            if not tag[2]:
                container = len(open_)
                enter(name, True)
                continue
            if container is None:
                continue  # the end of a container that never began
            depth = opened(name, container)
            if depth is not None:
                leave(depth)
                continue
            if not standing[name]:
                continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            close_block()
        if name in EMPTY:
            continue
        if tag[2]:
            depth = opened(name)
            if depth is not None:
                leave(depth)
            continue
        if name in BREAKS and open_ and open_[-1][0] == "p":
            leave(len(open_) - 1)
        if name in ("article", "main") and hidden and not any(n in ("article", "main") for n, _ in open_) \
                and not any(i for _, _, i in found):
            leave(next(i for i, (_, outside) in enumerate(open_) if outside))  # something before it was never closed
        enter(name, _outside(name, tag[4], articles > 0))
    if container is not None and open_[-1][0] == "head" and page[at:].strip():
        leave(container)
    if not hidden:
        parts.append(page[at:])
    close_block()
    return found


def first_labels(found: list[tuple[str, float, bool]]) -> list[bool | None]:
    """Whether each block is text (True) or boilerplate (False), as far as it can be told from the block alone."""
    labels: list[bool | None] = []
    lengths = [len(text.encode("utf-8", "replace")) for text, _, _ in found]
    for (text, links, inside), length in zip(found, lengths):
        words = text.lower().split()
        stops = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
        menu = links > LINKS and not (inside and (length >= LONG or links < WHOLLY))
        labels.append(False if menu else True if length >= LONG and stops >= STOPS else None)
    if True not in labels:  # the stop words are those of other languages
        labels = [True if label is None and length >= LONG else label for label, length in zip(labels, lengths)]
    return labels


def main_text(page: str | None) -> str:
    """The page's article, one block a line; empty if there is none."""
    found = blocks(page or "")
    if any(inside for _, _, inside in found):
        found = [block for block in found if block[2]]
    labels = first_labels(found)
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, after = [], 0
    for i, (text, _, inside) in enumerate(found):
        while after < len(decided) and decided[after] < i:
            after += 1
        near = decided[max(0, after - 1):after + 1]
        if labels[i] is not None:
            keep = labels[i]
        elif inside:
            keep = len(near) < 2 or after == 0 or labels[near[0]] or labels[near[1]]
        else:
            keep = not near or labels[min(near, key=lambda j: (abs(j - i), not labels[j]))]
        if keep:
            kept.append(text)
    return "\n".join(kept)


def with_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text`` to every page, in place of a column of that name.

    A NULL or empty page has an empty text; repeated rows get the same text, an empty table stays empty.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p) for p in batch], dtype="object")

    return pages.withColumn("text", F.pandas_udf(extract, "string")(F.col(page)))
