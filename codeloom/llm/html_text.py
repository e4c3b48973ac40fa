"""Extract a page's visible text, title, meta tags and links in one linear pass that tolerates malformed HTML."""

import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
# The attribute that holds the URL for each linking element.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# Unclosed markup matches to the end of the page, so no position is scanned twice.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|noscript|title)(?![^\s/>]){_ATTRIBUTES}>?+(.*?)(?:</\1\s*+>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?+"
    r"|[!?][^>]*+>?+)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
# No code point needs this many digits, and some such references exceed Python's integer parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_BREAK = "\0"


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_page(html: str) -> Page:
    tokens = _MARKUP.split(_OVERLONG_CHAR_REFERENCE.sub("�", html.replace(_BREAK, "")))
    fragments = tokens[:1]
    title = None
    metas = []
    links = []
    anchor, anchor_start = None, 0
    for hidden_tag, content, tag, attributes, text in zip(
        *(tokens[offset::5] for offset in range(1, 6))
    ):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                fragments.append(_BREAK)
            elif tag == "meta":
                metas.append(_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and (
                url := _attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
                if tag == "a":
                    anchor, anchor_start = links[-1], len(fragments)
            elif tag == "/a" and anchor:
                anchor["text"], anchor = (
                    _collapse_whitespace(
                        "".join(fragments[anchor_start:]).replace(_BREAK, " ")
                    ),
                    None,
                )
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = _collapse_whitespace(unescape(content))
        if text:
            fragments.append(unescape(text))
    lines = (
        _collapse_whitespace(line) for line in "".join(fragments).split(_BREAK) if line
    )
    return Page("\n".join(filter(None, [title, *lines])), title, metas, links)


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())


def _attributes(source: str) -> dict[str, str]:
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(source):
        attributes.setdefault(
            name.lower(), unescape(double_quoted or single_quoted or unquoted)
        )
    return attributes
