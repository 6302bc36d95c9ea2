"""Main text of web pages by template deduction over pages of one host.

Pages of a host are compared in groups.  A token is a tag at its place in the
element tree.  Tokens that occur equally often on every page of the group form
an equivalence class; a class is valid if every page holds it as whole
repetitions of one order.  A token's place in the tree nests the valid classes
in each other: together they are the template, and what lies between its tokens
are slots.  What reads the same in a slot on most pages is left out; the other
slots are the page's text.  Inside an article, where a byline or a heading may
well repeat, such text must also stand at its end, be a link or have a name of
page furniture.  Tags and names support this:
slots under page furniture (menus, headers, footers, sidebars, notices, adverts,
forms, comments) are left out, and so are, beside an article that holds most of
the text, lists of links and, where too few pages can be compared, all the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.sizes import broadcast_if_small
from marketloom.llm.url_filter import host_of
from marketloom.session import ensure_checkpoint_dir

#: Pages that are compared with each other; larger hosts are dealt into several groups.
GROUP_PAGES = 64
#: So many clearly different pages must hold a text before it can belong to the template.
LEAST_PAGES = 3
#: The attributes of a tag; a quote opens a value only right after "=".
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({ATTRIBUTES})>|<[!?][^>]*>", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text.
FURNITURE = frozenset("head nav header footer aside form button select dialog menu".split())
#: Words of a class, id or role that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus footer form header masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted related replies reply respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget complementary contentinfo".split())
#: Words that may stand beside such a word in a name inside an article, as in ``share-buttons``.
#: With any other word, as in ``related-work``, a name tells of the story.
BESIDE_NAMES = frozenset("area bar block body bottom box buttons container group icons inner item items label left links list "
                         "panel posts right section slot stories thread top unit wrapper".split())
#: Furniture that is never a wrapper around a whole page, unless it holds the page's main article.
PARTS = FURNITURE - {"form"}
PART_NAMES = frozenset("comment comments disqus related replies reply respond".split())
#: Words like ``has-sidebar`` or ``no-sidebar`` tell of a layout, not what the element is.
LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_]+[a-z0-9]+")
#: Elements that end when another of their kind begins.
SELF_CLOSING = {"p": ("p",), "li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
                "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
NAMED = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
SPACE = re.compile(r"\s+")


def _names(attributes: str) -> set[str]:
    return {w for _, m in NAMED.findall(attributes) for w in re.split(r"[^a-z0-9]+", LAYOUT.sub("", m.lower()))}


def _names_a_part(tag: str, attributes: str) -> bool:
    """Whether a whole name, not just a word of it, tells of furniture; a heading's id repeats its words."""
    for kind, value in NAMED.findall(attributes):
        if kind.lower() == "id" and re.fullmatch("h[1-6]", tag):
            continue
        for name in value.strip("\"'").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if words & FURNITURE_NAMES - {"header"} and words <= FURNITURE_NAMES - {"header"} | BESIDE_NAMES:
                return True
    return False


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if in_article:  # an article's own header holds its title
        return tag in FURNITURE - {"header"} or _names_a_part(tag, attributes)
    if tag in FURNITURE:
        return True
    return tag not in ("html", "body", "article", "main") and not _names(attributes).isdisjoint(FURNITURE_NAMES)


class Page:
    """A page as template tokens and the blocks of text between them."""

    def __init__(self, source: str):
        self.tokens: list[str] = []
        # Tokens before it, text, the furniture around it, number of its outermost article or 0.
        blocks: list[tuple[int, str, tuple[int, ...], int]] = []
        #: Per block: whether all its text is in links, and whether a name around it has a word of furniture.
        self.links: list[bool] = []
        self.hints: list[bool] = []
        link, plain = False, False
        parts: list[bool] = []  # per piece of furniture: whether it is never a wrapper
        around: list[tuple[int, ...]] = [()]  # per article: the furniture around it
        stack: list[tuple[str, str, tuple[int, ...], int, bool]] = [("", "", (), 0, False)]
        piece: list[str] = []

        def close_block() -> None:
            nonlocal plain
            text = SPACE.sub(" ", html.unescape("".join(piece))).strip()
            piece.clear()
            if text:
                self.links.append(not plain)
                self.hints.append(stack[-1][4])
                blocks.append((len(self.tokens), text, *stack[-1][2:4]))
            plain = False

        at = 0
        for found in TOKEN.finditer(source):
            piece.append(source[at:found.start()])
            plain = plain or not link and bool(piece[-1].strip())
            at = found.end()
            tag = (found[3] or "").lower()
            if tag == "a":
                link = not found[2]
            if not tag or tag in ("img", "wbr"):
                continue
            # An inline element is no block, but its name may make it furniture, up to its own end.
            if tag in INLINE and all(tag != open_[0] for open_ in stack) and (
                    found[2] or not _is_furniture(tag, found[4], stack[-1][3] > 0)):
                continue
            close_block()
            path = stack[-1][1]
            if found[2]:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                if depth:
                    path = stack[depth][1]
                    del stack[depth:]
                self.tokens.append(f"{path}/")
                continue
            for other in SELF_CLOSING.get(tag, ()):
                if stack[-1][0] == other:
                    stack.pop()
                    break
            _, path, furniture, article, hint = stack[-1]
            path = f"{path}>{tag}"
            self.tokens.append(path)
            if tag not in EMPTY and not found[4].rstrip().endswith("/"):
                if _is_furniture(tag, found[4], article > 0):
                    furniture = (*furniture, len(parts))
                    parts.append(tag in PARTS or not _names(found[4]).isdisjoint(PART_NAMES))
                if not article and tag in ("article", "main"):
                    article = len(around)
                    around.append(furniture)
                hint = article > 0 and (hint or not _names(found[4]).isdisjoint(FURNITURE_NAMES))
                stack.append((tag, path, furniture, article, hint))
        piece.append(source[at:])
        plain = plain or not link and bool(piece[-1].strip())
        close_block()
        wrappers = _wrappers(blocks, parts, around)
        #: Tokens before it, text, whether it is furniture, number of its outermost article or 0.
        self.blocks = [(at, text, not wrappers.issuperset(furniture), article) for at, text, furniture, article in blocks]


def _wrappers(blocks: list[tuple[int, str, tuple[int, ...], int]], parts: list[bool],
              around: list[tuple[int, ...]]) -> set[int]:
    """What looks like furniture but holds the page's longest article, or several blocks and most of its text."""
    articles, inside, pieces, free, total = Counter(), Counter(), Counter(), 0, 0
    for _, text, furniture, article in blocks:
        if article:
            articles[article] += len(text)
        if not furniture:
            free += len(text)
        if not any(parts[x] for x in furniture):
            total += len(text)
            inside.update(dict.fromkeys(furniture, len(text)))
            pieces.update(furniture)
    found = {x for x, size in inside.items() if size * 2 > total and pieces[x] > 1}
    if articles:
        longest = max(articles, key=articles.__getitem__)
        found |= {x for x in around[longest] if not parts[x] or articles[longest] > free}
    return found


def deduce_template(pages: list[Page]) -> set[str]:
    """Tokens of the valid equivalence classes of these pages."""
    counts = [Counter(p.tokens) for p in pages]
    classes: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for token in set().union(*counts):
        classes[tuple(c[token] for c in counts)].add(token)
    template: set[str] = set()
    # Classes that occur on more pages, and less often on each, enclose the others.
    for vector, tokens in sorted(classes.items(), key=lambda x: (x[0].count(0), sum(x[0]), -len(x[1]), min(x[1]))):
        if vector.count(0) * 2 > len(vector):
            continue
        orders = {tuple(dict.fromkeys(t for t in p.tokens if t in tokens)) for p, n in zip(pages, vector, strict=True) if n}
        if len(orders) == 1 and _whole(pages, tokens, vector, next(iter(orders))):
            template |= tokens
    return template


def _whole(pages: list[Page], tokens: set[str], vector: tuple[int, ...], order: tuple[str, ...]) -> bool:
    """Whether each page holds the class as complete repetitions of one order."""
    return all([t for t in p.tokens if t in tokens] == list(order) * n for p, n in zip(pages, vector, strict=True))


def different_pages(pages: list[Page]) -> list[int]:
    """A number per page; pages share it if over half of the smaller one's text is in the other, as in print views."""
    texts = [{text: len(text) for _, text, furniture, _ in page.blocks if not furniture} for page in pages]
    sizes = [sum(t.values()) for t in texts]
    numbers, firsts = [0] * len(pages), []
    for k in sorted(range(len(pages)), key=lambda k: (-sizes[k], sorted(texts[k]))):
        own = texts[k]
        same = (n for n, first in enumerate(firsts) if 2 * sum(own[t] for t in own.keys() & first.keys()) >= sizes[k])
        numbers[k] = next(same, len(firsts))
        if numbers[k] == len(firsts):
            firsts.append(own)
    return numbers


def main_texts(sources: list[str]) -> list[str]:
    """The text of each page of one host; near-equal pages count once for repeated text."""
    parsed = {s: Page(s) for s in dict.fromkeys(sources)}
    pages = list(parsed.values())
    template = deduce_template(pages)
    slots: list[list[tuple[str, str, bool, int]]] = []
    for page in pages:
        place = [""]  # a repeated token opens the same slot each time
        for token in page.tokens:
            place.append(token if token in template else place[-1])
        slots.append([(place[at], text, furniture, article) for at, text, furniture, article in page.blocks])
    # The same words in the same slot of most pages belong to the template.
    numbers = different_pages(pages)
    known = len(set(numbers))
    seen = Counter((slot, text) for _, slot, text in {
        (number, slot, text) for number, page in zip(numbers, slots, strict=True) for slot, text, _, _ in page})
    fixed = {x for x, n in seen.items() if n >= LEAST_PAGES and n * 2 > known}
    texts = []
    for page, blocks in zip(pages, slots, strict=True):
        last = {article: k for k, (slot, text, furniture, article) in enumerate(blocks)
                if not furniture and (slot, text) not in fixed}
        open_ = [(text, article, link) for k, ((slot, text, furniture, article), link, hint)
                 in enumerate(zip(blocks, page.links, page.hints, strict=True))
                 if not furniture and ((slot, text) not in fixed or article and not (link or hint) and k < last.get(article, 0))]
        sizes = Counter()
        for text, article, _ in open_:
            sizes[article] += len(text)
        free = sizes.pop(0, 0)
        beside = max(sizes.values(), default=0) <= free  # the story is not in an article
        texts.append(" ".join(text for text, article, link in open_
                              if article or beside or (known >= LEAST_PAGES and not link)))
    found = dict(zip(parsed, texts, strict=True))
    return [found[s] for s in sources]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Per row: id, url, text and n_chars (code points).

    Null pages are empty.  Pages without a host form a host of their own.  A
    host's pages are dealt into groups of about ``GROUP_PAGES`` by a hash of
    id and url, so that a large host keeps no task busy alone.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"), host_of(F.col(url_col)).alias("host"))
    hosts = rows.groupBy("host").agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups")).checkpoint()
    rows = rows.join(broadcast_if_small(hosts), "host").withColumn(
        "part", F.pmod(F.xxhash64("id", "url"), "groups")).drop("groups")

    def run(group: pa.Table) -> pa.Table:
        texts = main_texts(group.column("html").to_pylist())
        return pa.table({"id": group.column("id"), "url": group.column("url"), "text": pa.array(texts, pa.string()),
                         "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    kind = pages.schema[id_col].dataType.simpleString()
    return rows.groupBy("host", "part").applyInArrow(
        run, f"id {kind}, url string, text string, n_chars bigint").withColumnRenamed("id", id_col)
