"""Text blocks of HTML pages, with what the markup says about each."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|iframe|noscript|textarea|title|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>"""
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
# elements without content
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# elements that stand inside a line of text; all others begin a new block
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# elements that end an open one of their own kind
SIBLINGS = frozenset("li dt dd tr td th option".split())
# elements around an article, not in it
BOILERPLATE = frozenset("nav footer aside form button select dialog head".split())
# first or last parts of class names and ids for the same
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement sponsored promo banner cookie cookies consent gdpr notice popup modal overlay "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments respond disqus "
    "share sharing social related recommended newsletter subscribe signup login search widget".split()
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    boilerplate: int  # where the outermost element begins that the markup names menu, footer, advert or the like; else 0
    article: bool  # it lies in an article or main element


def _named_boilerplate(attributes: str) -> bool:
    for found in NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            parts = re.split(r"[-_]+", name)
            if parts[0] not in ("has", "with", "no") and not BOILERPLATE_NAMES.isdisjoint((parts[0], parts[-1])):
                return True
    return False


def html_blocks(html: str, spared: frozenset[int] = frozenset()) -> list[Block]:
    """The blocks of a page in order, white space joined and character references decoded.
    Elements that begin at the places in ``spared`` aren't taken for boilerplate.

    Markup may be broken: a paragraph ends where the next block begins, an end tag
    without its start is skipped, and elements left open end with the one around them.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    linked = at = 0
    # open elements with what holds inside them: boilerplate, article, link
    stack: list[tuple[str, int, bool, bool]] = []
    state = (0, False, False)

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, state[0], state[1]))
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        if token.start() > at:
            piece = html[at : token.start()]
            parts.append(piece)
            if state[2]:
                linked += len(piece.strip())
        at = token.end()
        name = token[3]
        if not name:
            continue
        name = name.lower()
        inline = name in INLINE
        if not inline:
            end_block()
        elif name == "br":
            parts.append(" ")
        if token[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
                if inline and stack[i][0] not in INLINE:
                    break
        elif name not in VOID:
            if not inline:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == "p" or stack[i][0] == name and name in SIBLINGS:
                        del stack[i:]
                        break
                    if stack[i][0] not in INLINE:
                        break
            within, article, link = stack[-1][1:] if stack else (0, False, False)
            if name in ("article", "main"):
                article = True
            if not within and token.end() not in spared:
                bad = name in BOILERPLATE or name == "header" and not article
                if not bad and token[4] and name not in ("html", "body", "main"):
                    bad = _named_boilerplate(token[4])
                within = token.end() if bad else 0
            stack.append((name, within, article, link or name == "a"))
        state = stack[-1][1:] if stack else (0, False, False)
    parts.append(html[at:])
    end_block()
    return blocks
