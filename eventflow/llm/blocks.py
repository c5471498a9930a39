"""Cut an HTML page into its text blocks, each with the elements that hold it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^'\">])*(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

#: Elements that start a new line of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new element of the same kind closes.
_CLOSES = {
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
}
_HOLDERS = frozenset("ul ol table dl div section article aside body main".split())


class Block(NamedTuple):
    """One line of text, the path of elements around it, and how much of it is link text."""

    text: str
    path: tuple[str, ...]
    linked: int


def _element(name: str, rest: str) -> str:
    """An element as its name and the words of its class, id and role."""
    if "=" not in rest:
        return name
    words = [p.lower() for found in _NAMED.findall(rest) for value in found for p in _PART.findall(value)]
    return " ".join([name, *words])


def blocks_of(page: str) -> list[Block]:
    """The blocks of ``page`` in order; white space runs become one space and empty blocks are left out."""
    out: list[Block] = []
    names: list[str] = []
    path: list[str] = []
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append(Block(text, tuple(path), linked))
            parts.clear()
        linked = 0

    def close(until: int) -> None:
        del names[until:], path[until:]

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at : token.start()]
            parts.append(piece)
            if "a" in names:
                linked += len(piece)
        at = token.end()
        name = token["name"]
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name in BLOCK:
            flush()
        if token["end"]:
            if name in names:
                close(len(names) - 1 - names[::-1].index(name))
            continue
        if name in BLOCK and "p" in names:
            close(len(names) - 1 - names[::-1].index("p"))
        for i in range(len(names) - 1, -1, -1):
            if names[i] in _CLOSES.get(name, ()):
                close(i)
            elif names[i] in _HOLDERS:
                break
        if name not in VOID:
            names.append(name)
            path.append(_element(name, token["rest"]))
    parts.append(page[at:])
    flush()
    return out
