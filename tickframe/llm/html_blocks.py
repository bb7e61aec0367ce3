"""Text blocks of an HTML page and the branches of the page that they hang on."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-zA-Z][^>]*+(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(?<![^\s\"'/])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_NUMBERS = re.compile(r"\d+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text isn't shown or isn't prose; all but the first two hold other elements.
UNSHOWN = frozenset("script style title textarea template noscript svg math select button iframe object head".split())
_RAW = frozenset("script style title textarea iframe noscript".split())
# Elements that group others and so are branches of a site's pages.
BRANCHES = frozenset("html body div section article main header footer nav aside form ul ol dl table menu dialog "
                     "figure details center".split())
BLOCKS = BRANCHES | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre address figcaption "
                              "summary hr fieldset legend tbody thead tfoot option hgroup search".split())
# An opening tag of the second kind ends an open element of the first.
_ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
         "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "head": {"body"}}

# A block: the names of the branches around it, from the root, and its text.
Block = tuple[tuple[str, ...], str]


def _name(tag: str, attrs: str) -> str:
    """A branch by tag, id, role and classes, with numbers made alike."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attrs)} if "=" in attrs else {}
    parts = [tag, *(f"{mark}{word.lower()}" for key, mark in (("id", "#"), ("role", "@"), ("class", "."))
                    for word in sorted(found.get(key, "").split()))]
    return _NUMBERS.sub("0", "".join(parts))


def blocks(html: str) -> Iterator[Block]:
    """The non-empty text blocks of a page in order.

    Character references are decoded and white space is folded.  Markup that
    isn't closed is closed where a browser would close it or at the end.
    """
    stack: list[tuple[str, str]] = []  # tag and, for branches, name
    hidden = 0
    text: list[str] = []
    at = 0

    def flush() -> Iterator[Block]:
        folded = " ".join(unescape("".join(text)).split())
        text.clear()
        if folded:
            yield tuple(name for _, name in stack if name), folded

    while (m := _TOKEN.search(html, at)) is not None:
        if not hidden and m.start() > at:
            text.append(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in BLOCKS and not hidden:
            yield from flush()
        if m["end"]:
            if any(tag == open_tag for open_tag, _ in stack):
                while True:
                    closed, _ = stack.pop()
                    hidden -= closed in UNSHOWN
                    if closed == tag:
                        break
            continue
        while stack and tag in _ENDS.get(stack[-1][0], ()):
            closed, _ = stack.pop()
            hidden -= closed in UNSHOWN
        if tag in VOID:
            continue
        if tag in BLOCKS and tag != "li" and any(open_tag == "p" for open_tag, _ in stack):
            # Inline elements left open inside a paragraph end with it.
            while stack.pop()[0] != "p":
                pass
        if tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        stack.append((tag, _name(tag, m["attrs"]) if tag in BRANCHES else ""))
        hidden += tag in UNSHOWN
    if not hidden and at < len(html):
        text.append(html[at:])
    yield from flush()
