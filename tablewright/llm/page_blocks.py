"""Blocks of a web page: a light tree of its block elements and their own text.

Inline elements belong to the block around them. Elements whose end tags are missing end where
the next block of their kind begins, as browsers have it. Scripts, styles, templates and
comments are no text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?:svg|math)(?=[\s/])(?:[^>"']++|"[^"]*"|'[^']*')*+(?<=/)>
    |<(script|style|noscript|template|iframe|object|svg|math|canvas|audio|video)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>
    |<(/?)([a-z][^\s/>]*)([^>]*)>
    |<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
#: Elements within a line of text.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike
    strong sub sup time tt u var wbr""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: What a start tag ends if it is still open, and the elements beyond which it doesn't reach.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}


@dataclass
class Block:
    tag: str
    attributes: str
    parent: int
    depth: int
    #: The block's own text, in runs that its child blocks part.
    runs: list[str] = field(default_factory=list)
    #: Characters of own text within links.
    linked: int = 0


def page_blocks(html: str) -> tuple[list[Block], list[tuple[int, int]]]:
    """The blocks, parents first, and the runs of text in page order as (block, run)."""
    blocks, order = [Block("", "", -1, 0)], []
    stack, text, link, linked, at = [0], [], False, 0, 0

    def flush() -> None:
        nonlocal linked
        if text:
            run = " ".join("".join(text).split())
            if run:
                block = blocks[stack[-1]]
                order.append((stack[-1], len(block.runs)))
                block.runs.append(run)
                block.linked += linked
            text.clear()
        linked = 0

    def close(tags: set[str] | frozenset[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            tag = blocks[stack[i]].tag
            if tag in tags:
                del stack[i:]
                return
            if tag in within:
                return

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            text.append(piece)
            linked += len(piece) * link

    for token in TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        ending = token[2] or token[5]
        if tag == "a":
            link = not ending
        elif tag in INLINE:
            continue
        elif tag in VOID:
            if tag in ("br", "hr"):
                text.append(" ")
        else:
            flush()
            link = False
            if ending:
                close({tag}, set())
                continue
            if blocks[stack[-1]].tag == "p":
                stack.pop()
            if tag in ENDS:
                close(*ENDS[tag])
            blocks.append(Block(tag, token[4] or token[7] or "", stack[-1], len(stack)))
            stack.append(len(blocks) - 1)
    add(html[at:])
    flush()
    return blocks, order


def visible_text(html: str) -> str:
    """All text of a page's body, one line for each run."""
    blocks, order = page_blocks(html)
    hidden = set()
    for i, block in enumerate(blocks):
        if block.tag == "head" or block.parent in hidden:
            hidden.add(i)
    return "\n".join(blocks[b].runs[r] for b, r in order if b not in hidden)
