"""Read the blocks of text in a web page, with the part of the page that each lies in."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

# A quote without a partner counts as any other character, so no tag is read more than once.
_TOKEN = regex.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|[^<]+|<""", regex.DOTALL
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup; it ends at their own end tag.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre search section select summary svg table tbody td"
    " template tfoot th thead tr ul".split()
)
CONTENT = frozenset(["article", "main"])
#: Parts of a page that are not its article.
ASIDE_TAGS = frozenset("aside button dialog footer form head menu nav search select svg template".split())
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
#: Words in a class or id that mark such parts.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " discussion footer menu modal nav navbar navigation newsletter notice overlay popup promo promotion related replies"
    " share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)


#: What a name says about the page and not about its element, as in "no-sidebar".
ABOUT_PAGE = re.compile(r"\b(?:no|has|with|without)[-_][\w-]+")


class Text(NamedTuple):
    """A block of text: the path of elements around it, whether an article holds it, whether it is set aside, and its links' share."""

    path: str
    content: bool
    aside: bool
    linked: float
    text: str


class _Open(NamedTuple):
    tag: str
    path: str
    content: bool
    aside: bool


def _opened(tag: str, attributes: str, outer: _Open) -> _Open:
    found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    names = re.findall(r"[a-z]+", f"{found.get('class', '')} {found.get('id', '')}".lower())
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    marked = tag in CONTENT or found.get("role") == "main"
    content = outer.content or marked
    header = not outer.content and (tag == "header" or "header" in names)
    own_names = re.findall(r"[a-z]+", ABOUT_PAGE.sub("", f"{found.get('class', '')} {found.get('id', '')}".lower()))
    named = not marked and not ASIDE_NAMES.isdisjoint(own_names)
    aside = hidden or header or tag in ASIDE_TAGS or found.get("role") in ASIDE_ROLES or named
    label = ".".join([tag, *sorted(set(names))])
    return _Open(tag, f"{outer.path}/{label}", content, outer.aside or (aside and tag not in ("html", "body")))


def read_blocks(page: str) -> Iterator[Text | str]:
    """The path of every element that opens, as a string, and every block of text, in page order.

    Broken markup is read as far as it goes: a new block ends an open
    paragraph, an end tag closes what lies inside, a missing one closes at the end.
    """
    stack = [_Open("", "", False, False)]
    parts: list[str] = []
    linked, in_link = 0, False

    def block() -> Iterator[Text]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield Text(stack[-1].path, stack[-1].content, stack[-1].aside, linked / max(1, sum(map(len, parts))), text)
        parts.clear()
        linked = 0

    at = 0
    while found := _TOKEN.match(page, at):
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            if not found[0].startswith(("<!", "<?", "</")):
                parts.append(found[0])
                linked += len(found[0]) * in_link
        elif tag in RAW:
            if not found[1]:
                end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "br":
            parts.append(" ")
        elif tag in VOID and tag != "hr":
            continue
        elif found[1]:
            in_link = in_link and tag != "a"
            if any(element.tag == tag for element in stack):
                yield from block()
                while stack.pop().tag != tag:
                    pass
        else:
            in_link = in_link or tag == "a"
            inner = _opened(tag, found[3], stack[-1])
            if tag in BLOCKS or inner.aside and not stack[-1].aside:
                yield from block()
                if stack[-1].tag == "p" or stack[-1].tag == tag == "li":
                    stack.pop()
                    inner = _opened(tag, found[3], stack[-1])
                yield inner.path
                if tag != "hr":
                    stack.append(inner)
    yield from block()


def article_text(page: str | None, repeated: frozenset[int] = frozenset(), name=hash) -> str:
    """The article's blocks, joined by spaces.

    Blocks whose ``name`` is in ``repeated`` belong to the host's template and go,
    wherever they lie, as do parts set aside. Of what is left, a page that
    marks its article has the text inside the marks, unless more text is outside:
    then the marks are on teasers. Outside marks, blocks of links go too.
    """
    blocks = [item for item in read_blocks(page or "") if isinstance(item, Text) and not item.aside]
    blocks = [block for block in blocks if name(block) not in repeated]
    inside = [block.text for block in blocks if block.content]
    outside = [block.text for block in blocks if not block.content and block.linked < 0.5]
    return " ".join(inside if sum(map(len, inside)) >= sum(map(len, outside)) else outside)
