"""Cut a page into its text blocks, in page order, each with the path of tags around it."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|title|svg|math|iframe|object|textarea|select"
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind, and an open paragraph.
SELF_CLOSING = frozenset("li dt dd tr td th option".split())

ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+"
#: Only svg and math can close themselves; a name such as svg-icon is that of another element, with text of the page.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/]){ATTRIBUTES}(?<=/)>|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|"
    rf"<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>|<[!?/][^>]*>|([^<]++|<)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_PART = re.compile(r"[a-z]+")


#: Words of a path that are kept, the innermost; no sound page nests that deep.
PATH_WORDS = 256


class Block(NamedTuple):
    path: tuple[str, ...]  #: tags, and the words of their classes, ids and roles as ".word"
    text: str
    linked: float  #: share of the text that is in links


def blocks(page: str) -> list[Block]:
    """The blocks that have text; character references decoded, white space turned into single spaces."""
    found: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []  # each with the path down to it
    depth: Counter[str] = Counter()  # open tags by name
    parts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        raw = "".join(parts)
        text = " ".join(html.unescape(raw).split())
        if text:
            found.append(Block(open_tags[-1][1] if open_tags else (), text, linked / len(raw)))
        parts.clear()
        linked = 0

    def close(tag: str) -> None:
        while depth[tag]:
            name, _ = open_tags.pop()
            depth[name] -= 1
            if name == tag:
                break

    for token in TOKEN.finditer(page):
        _, ends, tag, attributes, text = token.groups()
        if text:
            parts.append(text)
            linked += len(text) * (depth["a"] > 0)
        elif tag:
            tag = tag.lower()
            if tag in ("br", "img", "wbr"):
                parts.append(" " if tag == "br" else "")
                continue
            if tag not in INLINE:
                end_block()
            if ends:
                close(tag)
            elif tag not in VOID:
                if tag not in INLINE:
                    close("p")
                if tag in SELF_CLOSING and open_tags and open_tags[-1][0] == tag:
                    close(tag)
                path = open_tags[-1][1] if open_tags else ()
                if tag not in INLINE:
                    names = " ".join("".join(x) for x in NAMES.findall(attributes)).lower()
                    path = (*path, tag, *("." + word for word in NAME_PART.findall(names)))[-PATH_WORDS:]
                open_tags.append((tag, path))
                depth[tag] += 1
    end_block()
    return found
