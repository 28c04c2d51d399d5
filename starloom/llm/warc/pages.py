"""Extract the readable text, title, meta tags and links from a web page."""

from __future__ import annotations

import codecs
import re
from html import unescape
from typing import NamedTuple

# Matches a comment, a raw text element, a tag or a declaration. Unclosed markup matches to the end of the page,
# so no part of a page is scanned twice.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea)(?=[\s/>])([^>]*+)>?(.*?)(?:</\1[^>]*+>?|\Z)
        | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        | [!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_SNIFFED_BYTES = 1024

# Separators inserted into the extracted text at element boundaries.
_BLOCK_TAGS = (
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr ul"
).split()
_TAG_SEPARATORS = dict.fromkeys(_BLOCK_TAGS, "\0") | {"td": " ", "th": " "}

# Elements that link to another resource, mapped to the attribute that holds the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def decode_entity(entity: bytes, content_type: str) -> str:
    """Decode an HTTP entity body using, in order of precedence, its BOM, header charset, page charset or UTF-8."""
    if entity.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return entity.decode("utf-16", "replace")
    if not entity.startswith(codecs.BOM_UTF8):
        charset_match = _CHARSET.search(content_type) or _CHARSET.search(
            entity[:_SNIFFED_BYTES].decode("latin-1")
        )
        if charset_match and charset_match[1].lower() != "utf-8":
            try:
                return (
                    entity.decode(charset_match[1], "replace")
                    .encode(errors="replace")
                    .decode()
                )
            except (LookupError, UnicodeError):
                pass
    return entity.decode("utf-8-sig", "replace")


def parse_page(html: str) -> Page:
    """Parse HTML into a :class:`Page`.

    The text is the title followed by one line per block, with whitespace collapsed and HTML entities unescaped.
    """
    html = html.replace("\0", "�")
    fragments = []
    title = None
    metas = []
    links = []
    position = 0
    open_link: tuple[dict[str, str], int] | None = None
    for markup in _MARKUP.finditer(html):
        fragments.append(html[position : markup.start()])
        position = markup.end()
        tag = (markup[4] or markup[1] or "").lower()
        if separator := _TAG_SEPARATORS.get(tag.removeprefix("/")):
            fragments.append(separator)
        elif tag == "/a" and open_link:
            link, start_index = open_link
            link["text"], open_link = (
                _normalize_text("".join(fragments[start_index:]).replace("\0", " ")),
                None,
            )
        elif tag in _LINK_ATTRIBUTES:
            if url := _parse_attributes(markup[5] or markup[2] or "").get(
                _LINK_ATTRIBUTES[tag]
            ):
                links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
                open_link = (links[-1], len(fragments)) if tag == "a" else open_link
        elif tag == "meta":
            metas.append(_parse_attributes(markup[5]))
        elif tag == "title" and title is None:
            title = _normalize_text(markup[3])
    lines = map(_normalize_text, "".join([*fragments, html[position:]]).split("\0"))
    return Page("\n".join(filter(None, [title, *lines])), title, metas, links)


def _parse_attributes(source: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        attributes.setdefault(name.lower(), _resolve_entities("".join(values)))
    return attributes


def _normalize_text(source: str) -> str:
    return " ".join(_resolve_entities(source).split())


def _resolve_entities(source: str) -> str:
    """Unescape HTML entities. Return the text unchanged if a numeric entity exceeds Python's integer digit limit."""
    try:
        return unescape(source)
    except ValueError:
        return source
