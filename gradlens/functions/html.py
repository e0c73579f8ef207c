"""HTML fragments to text with built-in string functions: tag removal and entity decoding.

Listing pages are split into rows and cells with regular expressions in the JVM; no HTML library
runs per row. Tags become a separator (a space, or nothing for the older parser), entities are
decoded after tags are gone so that encoded markup stays text.
"""

from __future__ import annotations

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import collapse_ws

# The rest of a tag up to its '>'; one inside a quoted value doesn't end the tag.
_TAG_REST = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+>"""
# A markup tag, comment or declaration; a bare '<' followed by a space stays text.
TAG_PATTERN = rf"(?s)<(?:!--.*?-->|[/!?]?[A-Za-z]{_TAG_REST})"
# Comments, and elements whose content is no markup.
_NOT_MARKUP = r"(?is)<!--.*?(?:-->|$)|<(script|style)\b.*?(?:</\1\s*>|$)"
# A character reference at the start of what follows an ampersand.
_REFERENCE = r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
# The standard's named references, as JSON for a map constant.
_NAMED = json.dumps({name[:-1]: text for name, text in html5.items() if name.endswith(";")})
# Numbers 128 to 159 stand for the characters of the windows-1252 page, as in browsers.
_WINDOWS = json.dumps({str(n): bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)})


def _codepoint_char(cp: Column) -> Column:
    """The character with Unicode code point ``cp`` (UTF-32 bytes decoded)."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "utf-32")


def decode_entities(s: Column) -> Column:
    """Decode every character reference once, from left to right; unknown ones stay as they are."""
    named, windows = (F.from_json(F.lit(m), "map<string,string>") for m in (_NAMED, _WINDOWS))

    def piece(p, i):
        ref = F.regexp_extract(p, _REFERENCE, 1)
        digits = F.substring(ref, 2, 16)
        is_hex = F.lower(F.substring(digits, 1, 1)) == "x"
        cp = F.when(is_hex, F.conv(F.substring(digits, 2, 16), 16, 10)).otherwise(digits).try_cast("bigint")
        ok = (cp > 0) & (cp <= 0x10FFFF) & ((cp < 0xD800) | (cp > 0xDFFF))
        text = F.when(~ref.startswith("#"), F.try_element_at(named, ref)).when(
            ok, F.coalesce(F.try_element_at(windows, cp.cast("string")), _codepoint_char(cp)))
        return (F.when(i == 0, p)
                .when((ref != "") & text.isNotNull(), F.concat(text, F.substring(p, F.length(ref) + 2, 1 << 30)))
                .otherwise(F.concat(F.lit("&"), p)))

    return F.array_join(F.transform(F.split(s, "&", -1), piece), "")


def fragment_text(fragment: Column, separator: str = " ") -> Column:
    """Text of an HTML fragment: tags replaced by ``separator``, entities decoded, white space
    runs collapsed and trimmed."""
    stripped = F.regexp_replace(fragment, TAG_PATTERN, separator)
    return collapse_ws(F.when(fragment.contains("&"), decode_entities(stripped)).otherwise(stripped))


def markup(html: Column) -> Column:
    """A page without its comments, scripts and styles, so that no element is looked for inside them."""
    return F.when(html.rlike(r"<(?i:!--|script|style)"), F.regexp_replace(html, _NOT_MARKUP, " ")).otherwise(html)


def _split_flat(html: Column, tag: str) -> Column:
    parts = F.filter(F.split(html, rf"<(?i:{tag})\b", -1), lambda x, i: i > 0)
    return F.transform(parts, lambda p: F.regexp_replace(
        F.regexp_replace(p, rf"(?s)</(?i:{tag})\s*>.*$", ""), "^" + _TAG_REST, ""))


def _split_nested(html: Column, tag: str) -> Column:
    parts = F.split(html, rf"(?i)(?=</?(?:{tag}|table)\b)", -1)

    def element(i: Column) -> Column:
        start = F.struct(F.lit(0).alias("depth"), F.lit(True).alias("open"),
                         F.regexp_replace(F.element_at(parts, i), "^" + _TAG_REST, "").alias("text"))

        def take(acc, p):
            ends = (acc["depth"] == 0) & p.rlike(rf"(?i)^<(?:/?{tag}|/table)\b")
            still = acc["open"] & ~ends
            step = F.when(p.rlike(r"(?i)^<table\b"), 1).when(p.rlike(r"(?i)^</table\b"), -1).otherwise(0)
            return F.struct((acc["depth"] + step).alias("depth"), still.alias("open"),
                            F.when(still, F.concat(acc["text"], p)).otherwise(acc["text"]).alias("text"))

        return F.aggregate(F.slice(parts, i + 1, F.size(parts)), start, take, lambda acc: acc["text"])

    opening = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda i: F.element_at(parts, i).rlike(rf"(?i)^<{tag}\b"))
    return F.transform(opening, element)


def split_elements(html: Column, tag: str, tables: int = 0) -> Column:
    """Inner parts of every ``<tag ...>`` element of a fragment, in document order.

    An element ends at its closing tag, or at the next opening tag of the same name when the closing
    tag is missing. Elements of a table inside it belong to it, and are listed on their own as well.
    ``tables`` is the number of tables the fragment may hold without any nesting.
    """
    nested = F.regexp_count(html, F.lit(r"<(?i:table)\b")) > tables
    return F.when(nested, _split_nested(html, tag)).otherwise(_split_flat(html, tag))


def first_href(fragment: Column, prefix: str = "") -> Column:
    """href of the first ``<a>`` tag whose href starts with ``prefix``, quoted or not; '' when there is none."""
    p = re.escape(prefix)
    before = r"""(?:[^>"']|"[^"]*+"|'[^']*+')*?\s"""
    value = rf"""("{p}[^"]*|'{p}[^']*|(?!["']){p}[^\s>]*)"""
    href = F.ltrim(F.regexp_extract(fragment, rf"(?is)<a\b{before}href\s*=\s*{value}", 1), F.lit("\"'"))
    return F.when(href.contains("&"), decode_entities(href)).otherwise(href)
