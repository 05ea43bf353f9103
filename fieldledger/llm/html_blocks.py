"""The leaf text blocks of an HTML page, with the elements around each."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is never shown as text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "svg", "iframe", "object"}
#: Hidden elements that other markup ends if their own end is missing; the others then hide the rest of the page.
BREAKABLE = {"select", "svg"}
#: Elements without content.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that flow within a line; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end where the next of these begins.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    text: str
    around: list[tuple[str, ...]]  # for each element from the outside in: its tag and the words of its names
    linked: int  # characters inside links


def leaf_blocks(html: str) -> list[Block]:
    """Blocks in page order: references decoded, white space runs made one space, none empty."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, [own for _, own in stack], linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            parts.append(text)
            if any(tag == "a" for tag, _ in stack[-4:]):
                linked += len(text.strip())

    while match := _MARKUP.search(html, at):
        add(html[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if match[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag == "svg" and match[3].endswith("/"):
            continue  # closed by its own tag
        elif tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else at if tag in BREAKABLE else len(html)
        elif tag not in EMPTY:
            if tag not in INLINE:  # ends an open paragraph and what is open inside it
                open_ = [t for t, _ in stack]
                for depth in range(len(open_) - 1, -1, -1):
                    if open_[depth] == "p" or open_[depth] in ITEMS.get(tag, ()):
                        del stack[depth:]
                    elif open_[depth] not in INLINE:
                        break
            names = " ".join(m[1] for m in _NAMES.finditer(match[3])) if "=" in match[3] else ""
            stack.append((tag, (tag, *(w.lower() for w in _WORD.findall(names)))))
    add(html[at:])
    end_block()
    return found
