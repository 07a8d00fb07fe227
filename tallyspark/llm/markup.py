"""Cutting a web page into its blocks of text."""

from __future__ import annotations

import re
from functools import cache
from html import unescape
from typing import NamedTuple

#: A comment, a declaration or a tag. A tag may break off at the end of the page, and ends
#: of tags inside quoted values don't count.
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([A-Za-z][^\s/>]*)"""
                  r"""((?>[^>"'=]+|=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|["'=])*+)(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Their content is never text of the page. Without an end tag the first group hides all that follows.
_RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "template"}
_SKIPPED = _RAW | {"button", "select", "svg", "canvas", "object", "audio", "video"}
#: Elements that begin and end a block of text.
_BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
#: Elements that end an open one of their own kind, up to the element that holds both.
_SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: The nearest elements around a block that its path names.
DEPTH = 12


class Block(NamedTuple):
    """Text between two block tags, and the elements around it: names, then words of classes and ids."""

    path: str
    text: str


@cache
def _end_of(name: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(name)}(?![^\s/>])[^>]*(?:>|\Z)", re.I)


def _described(name: str, attributes: str) -> str:
    found = (word for value in _NAMES.findall(attributes) for word in _WORD.findall(value.lower()))
    return " ".join([name, *(f".{word}" for word in dict.fromkeys(found))])


def whole_path(elements: list[str], text: str, linked: bool) -> str:
    """The path of a block: the elements around it, the innermost, and how long the text is."""
    n = text.count(" ") + 1
    inner = next((name for some in reversed(elements) for name in reversed(some.split()) if name[0] != "."), "body")
    return " ".join([*elements, f"in-{inner}", "short" if n < 5 else "middle" if n < 20 else "long", *(["linked"] if linked else [])])


def _opened(name: str, stack: list[tuple[str, str]]) -> None:
    """Close what a new element ends: a paragraph, and siblings whose end tag is missing."""
    if stack and stack[-1][0] == "p":
        stack.pop()
    own, around = _SIBLINGS.get(name, ((), ()))
    for i in range(len(stack) - 1, -1, -1) if own else ():
        if stack[i][0] in around:
            break
        if stack[i][0] in own:
            del stack[i:]
            break


def page_blocks(html: str) -> list[Block]:
    """All blocks of text of a page, in order; white space inside them is one space.

    Character references are decoded. Line breaks count as white space, other inline tags
    as nothing. A path also says whether most of the text is linked.
    """
    blocks, stack, text, endless = [], [], [], set()
    at, linking, linked = 0, False, 0

    def close():
        nonlocal linked
        whole = " ".join("".join(text).split())
        if whole:
            blocks.append(Block(whole_path([described for _, described in stack[-DEPTH:]], whole, 2 * linked > len(whole)), whole))
        text.clear()
        linked = 0

    while at < len(html):
        tag = _TAG.search(html, at)
        piece = html[at:tag.start() if tag else len(html)]
        if piece:
            text.append(unescape(piece))
            linked += len(piece) if linking else 0
        if tag is None:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name in _SKIPPED and not tag[1] and name not in endless:
            end = _end_of(name).search(html, at)
            if end or name in _RAW:
                at = end.end() if end else len(html)
            else:
                endless.add(name)
        elif name == "br":
            text.append(" ")
        elif name == "a":
            linking = not tag[1]
        elif name in _BLOCKS:
            close()
            if not tag[1]:
                _opened(name, stack)
                if name != "hr":
                    stack.append((name, _described(name, tag[3])))
            else:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == name:
                        del stack[i:]
                        break
    close()
    return blocks
