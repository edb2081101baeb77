"""Tokenise an HTML page into block-level tags and the text blocks between them."""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Page zones inferred from markup; FURNITURE is boilerplate. From BODY up, higher zones are more likely main content.
FURNITURE, FORM, BODY, MAIN, ARTICLE = range(5)

# Respectively: tags that end a text block, have no content, are closed by a sibling, and are never main content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Names with these prefixes, such as "has-sidebar", are modifiers and don't mark the element as boilerplate.
_MODIFIER_NAMES = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe) (?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
        | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_FIRST_CLASS = re.compile(r"""\bclass\s*+=[\s"']*+([a-z_-]*+)""", re.IGNORECASE)


class Block(NamedTuple):
    """A text block at token index `position`, with boilerplate removed. `linked` counts its characters inside links.

    `slot` identifies its location in the page layout, as a hash of the enclosing block elements and their classes.
    """

    position: int
    text: str
    zone: int
    linked: int
    slot: int


class PageStream:
    """A tokenised page: `tokens`, their `lengths` in words (1 per tag), and `blocks` outside boilerplate and forms.

    Accepts any string. As in a browser, an end tag closes any open descendants, an unmatched end
    tag is ignored, and an unterminated comment, script or tag extends to the end of the input. If
    `detect_zones` is false, the whole page is treated as BODY.
    """

    def __init__(self, page: str, detect_zones: bool = True):
        self._zones = detect_zones
        self.tokens: list[str] = []
        self.lengths: list[int] = []
        self.blocks: list[Block] = []
        self._stack = [("", BODY, 1)]
        self._open = Counter()
        self._pieces = []

        parts = _MARKUP.split(page)
        self._text(parts[0])
        for closing, name, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if name:
                self._tag(closing, name.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()

    def _tag(self, closing: str, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            if self._pieces:
                self._end_block()
            self.tokens.append(f"<{closing}{name}>")
            self.lengths.append(1)
            if not closing and name != "br":
                self._close("p")
        if closing:
            self._close(name)
        elif (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            if name in _SIBLING_TAGS and self._stack[-1][0] == name:
                self._close(name)
            _, zone, slot = self._stack[-1]
            if name in _BLOCK_TAGS:
                slot = zlib.crc32(
                    " ".join([name, *_FIRST_CLASS.findall(attributes)]).encode(), slot
                )
            self._stack.append(
                (
                    name,
                    _classify_zone(zone, name, attributes) if self._zones else BODY,
                    slot,
                )
            )
            self._open[name] += 1

    def _close(self, name: str) -> None:
        closed = None if self._open.get(name) else name
        while closed != name:
            closed = self._stack.pop()[0]
            self._open[closed] -= 1

    def _text(self, text: str) -> None:
        self._pieces.append(
            (_unescape_html(text), self._stack[-1][1], self._open.get("a"))
        )

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        content = [fragment for fragment in fragments if fragment[1] >= BODY]
        if words := "".join([fragment[0] for fragment in content or fragments]).split():
            text = " ".join(words)
            if content:
                link_chars = sum(
                    [len(fragment) for fragment, _, in_link in content if in_link]
                )
                self.blocks.append(
                    Block(
                        len(self.tokens),
                        text,
                        content[0][1],
                        link_chars,
                        self._stack[-1][2],
                    )
                )
            self.tokens.append(text)
            self.lengths.append(len(words))


def _classify_zone(parent_zone: int, tag: str, attributes: str) -> int:
    """Return an element's zone. Some sites wrap the whole page in a form, so a form may contain an article."""
    if parent_zone == FURNITURE and tag != "main" or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    attrs = (
        {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes.lower())
        }
        if attributes
        else {}
    )
    if tag == "main" or attrs.get("role") == "main":
        return max(parent_zone, MAIN)
    keywords = _names(attrs) if attrs and tag not in ("html", "body") else ()
    if (
        not _BOILERPLATE_NAMES.isdisjoint(keywords)
        or parent_zone < MAIN
        and (tag == "header" or "header" in keywords)
    ):
        return FURNITURE
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return FURNITURE
    if (
        tag == "article"
        or attrs.get("role") == "article"
        or attrs.get("itemprop") == "articlebody"
    ):
        return ARTICLE
    return FORM if tag == "form" else parent_zone


def _names(attrs: dict[str, str]) -> list[str]:
    names = [
        re.split("[^a-z]+", name)
        for key in ("class", "id", "role")
        for name in attrs.get(key, "").split()
    ]
    return [
        word for words in names if words[0] not in _MODIFIER_NAMES for word in words
    ]


def _unescape_html(text: str) -> str:
    """Decode character references. Very long numeric ones are invalid and can exceed Python's integer parsing limit."""
    return html.unescape(re.sub("&#[0-9]{1000,};?", "�", text)) if "&" in text else text
