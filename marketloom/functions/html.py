"""HTML to text with built-in column expressions.

These replace a per-row HTML parser: every step is a ``regexp_replace`` or
``regexp_extract`` over the whole column, so pages never leave the JVM.
Patterns use lazy quantifiers on single characters, which Java's regex
engine runs iteratively, so very long pages do not exhaust the stack.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import strip_unicode, with_columns_once

# Character codes of the HTML entity names; "apos" comes from XML.
ENTITY_CODES = name2codepoint | {"apos": 39}

# Tags whose start or end ends a line of story text.
STORY_BLOCK_TAGS = ("p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "br",
                    "article", "main", "section")

# Filing markup also breaks lines at tables, headers and SGML header tags;
# table cells are separated by a space so each table row stays one line.
FILING_BLOCK_TAGS = STORY_BLOCK_TAGS + ("table", "thead", "tbody", "ul", "ol", "title",
                                        "type", "sequence", "filename", "description", "text")


# A tag's name ends at white space, a slash or the closing bracket, so <main-menu> is no <main>.
NAME_END = r"(?=[\s/>])"

# What follows a tag's name: attributes and the closing bracket.  A quote opens a value only right
# after "="; inside it ">" does not close the tag.  A tag that is never closed runs to the end.
TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?:>|\z)"""

# One attribute with the white space before it.
ATTRIBUTE = r"""[\s/]*+[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def drop_invisible(html: Column | str) -> Column:
    """Remove scripts, styles and comments, whichever starts first winning."""
    return F.regexp_replace(
        _c(html),
        rf"(?is)<(script|style){NAME_END}{TAG_REST}.*?(?:</\1{NAME_END}[^>]*>|\z)|<!--.*?(?:-->|\z)", " ")


def decode_entities(text: Column | str) -> Column:
    """Decode each numeric or named character reference once, from left to right.

    Numbers that are no character become U+FFFD; unknown names stay as they are.
    """
    text = _c(text)
    pieces = F.regexp_extract_all(text, F.lit(r"(?s)&#?[0-9A-Za-z]+;|[^&]+|&"), 0)
    names = F.str_to_map(F.lit(" ".join(f"{name}={code}" for name, code in ENTITY_CODES.items())),
                         F.lit(" "), F.lit("="))

    def decoded(piece: Column) -> Column:
        code = (F.when(piece.rlike("^&#[0-9]{1,9};$"), F.regexp_extract(piece, "[0-9]+", 0))
                .when(piece.rlike("^&#[xX][0-9a-fA-F]{1,7};$"),
                      F.conv(F.regexp_extract(piece, "[xX]([0-9a-fA-F]+)", 1), 16, 10))
                .when(piece.rlike("^&[A-Za-z][0-9A-Za-z]*;$"),
                      F.try_element_at(names, F.regexp_extract(piece, "[0-9A-Za-z]+", 0)))).cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        # Beyond the basic plane a character is two UTF-16 units.
        over = code - 0x10000
        units = F.when(code < 0x10000, F.lpad(F.hex(code), 4, "0")).otherwise(F.concat(
            F.hex(F.shiftright(over, 10) + 0xD800), F.hex(over.bitwiseAND(0x3FF) + 0xDC00)))
        char = F.when(valid, F.decode(F.unhex(units), "UTF-16BE")).otherwise("\uFFFD")
        return F.when(F.startswith(piece, F.lit("&")) & code.isNotNull(), char).otherwise(piece)

    return F.when(F.contains(text, F.lit("&")), F.array_join(F.transform(pieces, decoded), "")).otherwise(text)


# Any tag, comment start or declaration; a "<" before anything else is text.
ANY_TAG = rf"</?[A-Za-z]{TAG_REST}|<[/!?][^>]*+(?:>|\z)"


def break_lines(html: Column | str, block_tags: tuple[str, ...] = STORY_BLOCK_TAGS,
                cell_tags: tuple[str, ...] = (), inline: str = "") -> Column:
    """Turn block tags into newlines, cell tags into spaces, other tags into ``inline``.

    A ``<`` that no letter, ``/``, ``!`` or ``?`` follows is text, as in ``5 < 6``.
    """
    blocks = "|".join(block_tags)
    out = F.regexp_replace(_c(html), rf"(?i)</?(?:{blocks}){NAME_END}{TAG_REST}", "\n")
    if cell_tags:
        cells = "|".join(cell_tags)
        out = F.regexp_replace(out, rf"(?i)(?:[ \t]*</?(?:{cells}){NAME_END}{TAG_REST}[ \t]*)+", " ")
    return F.regexp_replace(out, ANY_TAG, inline)


def clean_lines(text: Column | str) -> Column:
    """Trim every line, drop empty lines and join with single newlines."""
    lines = F.transform(F.split(_c(text), r"\r?\n|\r"),
                        lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    return F.array_join(F.filter(lines, lambda s: s != ""), "\n")


def visible_lines(html: Column | str, block_tags: tuple[str, ...] = STORY_BLOCK_TAGS,
                  cell_tags: tuple[str, ...] = (), inline: str = "") -> Column:
    """Visible text of markup as non-empty trimmed lines (an array)."""
    text = decode_entities(break_lines(drop_invisible(html), block_tags, cell_tags, inline))
    lines = F.transform(F.split(text, r"\r?\n|\r"),
                        lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    return F.filter(lines, lambda s: s != "")


def first_element(html: Column | str, tag: str) -> Column:
    """Inner HTML of the first ``tag`` element, null when there is none.

    Elements of the same name inside it belong to it.  An unclosed element
    runs to the end of the page.
    """
    h = _c(html)
    pieces = F.split(F.regexp_replace(h, rf"(?is)^.*?(?=<{tag}{NAME_END})", ""), rf"(?i)(?=</?{tag}{NAME_END})")

    def take(acc: Column, piece: Column) -> Column:
        depth = acc["depth"] + F.when(piece.startswith("</"), -1).otherwise(1)
        return F.when(acc["depth"] == 0, acc).otherwise(
            F.struct(depth.alias("depth"), (acc["taken"] + F.when(depth > 0, 1).otherwise(0)).alias("taken")))

    # The first piece opens the element; each later one starts with a tag of the same name.
    run = F.aggregate(F.slice(pieces, 2, F.size(pieces)),
                      F.struct(F.lit(1).alias("depth"), F.lit(1).alias("taken")), take)
    inner = F.regexp_replace(F.array_join(F.slice(pieces, 1, run["taken"]), ""),
                             rf"(?is)^<{tag}{NAME_END}{TAG_REST}", "")
    return F.when(h.rlike(rf"(?i)<{tag}{NAME_END}"), inner)


def without_elements(html: Column | str, tags: tuple[str, ...]) -> Column:
    """Remove whole elements of the given names, with the elements inside them.

    Where such a tag is never closed, each start tag goes with all up to the
    next end tag of its name.
    """
    h, alt = _c(html), "|".join(tags)
    pieces = F.split(h, rf"(?i)(?=</?(?:{alt}){NAME_END})")

    def keep(acc: Column, piece: Column) -> Column:
        closes = piece.rlike(rf"(?i)^</(?:{alt}){NAME_END}")
        opens = piece.rlike(rf"(?i)^<(?:{alt}){NAME_END}")
        depth = F.greatest(acc["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0), F.lit(0))
        rest = F.when(closes, F.regexp_replace(piece, r"^</[^>]*>", "\n")).otherwise(piece)
        return F.struct(depth.alias("depth"), F.when(depth == 0, F.concat(acc["kept"], F.array(rest)))
                        .otherwise(acc["kept"]).alias("kept"))

    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("kept"))
    paired = F.aggregate(pieces, start, keep,
                         lambda acc: F.when(acc["depth"] == 0, F.array_join(acc["kept"], "")))
    return F.coalesce(paired, F.regexp_replace(h, rf"(?is)<({alt}){NAME_END}{TAG_REST}.*?</\1\s*>", "\n"))


def main_text(html: Column | str) -> Column:
    """Main story text of a page.

    Scripts, styles and comments go first.  Then the inner HTML of the first
    ``article``, else of the first ``main``, else the body without its
    ``nav``, ``header``, ``footer`` and ``aside`` elements.  Block tags end
    lines, other tags are dropped, entities decoded, lines trimmed and empty
    lines dropped.  An unclosed ``<p>`` simply ends at the next block tag.
    """
    page = drop_invisible(html)
    body = F.coalesce(first_element(page, "body"),
                      F.regexp_replace(page, rf"(?is)<head{NAME_END}.*?</head\s*>", " "))
    chosen = F.coalesce(first_element(page, "article"), first_element(page, "main"),
                        without_elements(body, ("nav", "header", "footer", "aside")))
    return F.coalesce(clean_lines(decode_entities(break_lines(chosen))), F.lit(""))


def with_main_text(df: DataFrame, html: str = "html", out: str = "content") -> DataFrame:
    """Add :func:`main_text` of ``html`` as ``out``, computing each stage once.

    Same result as ``main_text``; the page without scripts and the chosen
    element are materialised in turn so no regex runs twice on a page.
    """
    staged = with_columns_once(df, {"_page": drop_invisible(html)})
    page = F.col("_page")
    body = F.coalesce(first_element(page, "body"),
                      F.regexp_replace(page, rf"(?is)<head{NAME_END}.*?</head\s*>", " "))
    staged = with_columns_once(staged, {"_chosen": F.coalesce(
        first_element(page, "article"), first_element(page, "main"),
        without_elements(body, ("nav", "header", "footer", "aside")))})
    text = F.coalesce(clean_lines(decode_entities(break_lines("_chosen"))), F.lit(""))
    return with_columns_once(staged.drop("_page"), {out: text}).drop("_chosen")


def tags_named(html: Column | str, name: str) -> Column:
    """All start tags of a name, as an array."""
    return F.regexp_extract_all(_c(html), F.lit(rf"(?is)<{name}{NAME_END}{TAG_REST}"), 0)


def attribute(tag: Column, name: str) -> Column:
    """Value of a start tag's attribute as written, quoted or not; '' if the tag lacks it."""
    pattern = rf"""(?is)^<\w++(?:{ATTRIBUTE})*?[\s/]*+{name}\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+)"""
    return F.regexp_replace(F.regexp_extract(tag, pattern, 1), r"""(?s)^(["'])(.*)\1$""", "$2")


def _first_value(tags: Column, key_attr: str, key: str, value_attr: str) -> Column:
    """``value_attr`` of the first tag whose ``key_attr`` holds the word ``key``, decoded; null if empty."""
    found = F.filter(tags, lambda tag: F.array_contains(F.split(F.lower(attribute(tag, key_attr)), r"\s+"), key))
    return F.nullif(strip_unicode(decode_entities(attribute(F.get(found, 0), value_attr))), F.lit(""))


def meta_value(html: Column | str, key_attr: str, key: str) -> Column:
    """Content of the first ``<meta key_attr="key">``; attributes may stand in any order."""
    return _first_value(tags_named(html, "meta"), key_attr, key, "content")


def link_href(html: Column | str, rel: str) -> Column:
    """Address of the first ``<link rel="...">`` of a kind."""
    return _first_value(tags_named(html, "link"), "rel", rel, "href")


def title_text(html: Column | str) -> Column:
    """Text of the first ``<title>``, entities decoded and trimmed; null if empty."""
    raw = F.regexp_extract(_c(html), rf"(?is)<title{NAME_END}{TAG_REST}(.*?)</title\s*>", 1)
    return F.nullif(strip_unicode(decode_entities(raw)), F.lit(""))
