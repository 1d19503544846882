"""Web pages as the sequence of their text blocks, each with the path of tags above it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Their content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|iframe|object|canvas"
#: These stand inside a block and don't end it.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open one of these ends where the next of its kind begins.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

#: A head ends at its end tag, which may be left out, or before the first text or element that can't stand in one.
HEAD = r"""<head\b[^>]*>
    (?:\s+
    |<!--.*?-->
    |<(?P<inner>title|script|style|noscript|template)\b[^>]*>.*?(?:</(?P=inner)\s*>|(?=</head\s*>))
    |</?(?:title|meta|link|base|basefont|bgsound|noscript|template)\b[^>]*>
    )*+(?:</head\s*>)?"""

MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |{HEAD}
    |<svg\b[^>]*/>
    |<(?P<hidden>{HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[A-Za-z][A-Za-z0-9:-]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*)>
    |<[!?/][^>]*>""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Block(NamedTuple):
    path: tuple[str, ...]  # tags above the text and the words of their class, id and role
    text: str  # references decoded, white space single, trimmed
    linked: float  # share of the text inside links


def blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order; markup that never closes does no harm."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                out.append(Block(tuple(x for _, names in stack for x in names), text, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    anchors = 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += (m.start() - at) * (anchors > 0)
        at = m.end()
        if not (name := m["name"]):
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                anchors = 0 if m["end"] else 1
            continue
        close()
        anchors = 0
        if m["end"]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in VOID:
            if name in SIBLINGS and stack and stack[-1][0] == name:
                stack.pop()
            given = [x for values in NAMED.findall(m["attributes"]) for x in re.split(r"[^a-z]+", "".join(values).lower()) if x]
            stack.append((name, (name, *given)))
    if at < len(html):
        parts.append(html[at:])
    close()
    return out
