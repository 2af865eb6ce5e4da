"""Parse possibly malformed HTML into DOM leaf blocks, annotated with their ancestors' roles."""

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

CONTENT = "content"

# Keywords for each page role, matched against tag names and class, id and role attributes.
ROLE_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination toolbar",
    "header": "header masthead topbar banner",
    "footer": "footer foot contentinfo copyright legal",
    "sidebar": "aside sidebar side complementary widget related recommended share social",
    "notice": "dialog notice cookie cookies consent gdpr alert popup modal",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo",
    "form": "form button select search login signup subscribe newsletter",
    "comments": "comment comments reply replies discussion",
    CONTENT: "article main content post entry story",
}

_ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset("body head hr html".split())
_GROUPING_TAGS = frozenset("blockquote dl figure ol section ul".split())
_NON_TEXT_TAGS = frozenset("audio canvas datalist object svg template video".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_TOKEN = re.compile(
    r"""(?P<text>(?:[^<]++|<(?![a-z!?/]))++)
    | <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Names such as "has-comments" that describe a state or topic rather than the element itself.
_MODIFIER = re.compile(r"\b(?:has|with|without|no|category|tag)[-_]\S*", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text between block-level tags.

    `roles` lists the distinct roles of its ancestors, from outermost to innermost.
    `container` is the id of the block element's parent, whose tag is `parent_tag`. Lists and
    sections are treated as part of their enclosing element.
    """

    text: str
    link_share: float
    tag: str
    parent_tag: str
    roles: tuple[str, ...]
    container: int


class _Element(NamedTuple):
    tag: str
    number: int
    roles: tuple[str, ...]
    hidden: bool
    in_link: bool
    block_depth: int


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible, non-empty blocks in document order, in linear time.

    Character references are decoded and whitespace is collapsed. Unclosed elements are closed
    where a browser would typically close them, and unmatched end tags are ignored.
    """
    parser = _ParserState()
    for text, _, closing, tag, attributes in (
        token.groups() for token in _TOKEN.finditer(html)
    ):
        if text:
            parser.add_text(text)
        elif not tag or (tag := tag.lower()) in _VOID_TAGS:
            continue
        elif tag == "br":
            parser.add_text(" ")
        elif tag in _BREAK_TAGS:
            parser.end_block()
        elif closing:
            parser.close(tag)
        else:
            parser.open(tag, attributes)
    parser.end_block()
    return parser.blocks


class _ParserState:
    """The stack of open elements and the text buffered since the last block ended."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("body", 0, (), False, False, 0)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._containers: set[int] = set()
        self._texts: list[str] = []
        self._linked = self._elements = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            decoded = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._texts.append(decoded)
            self._linked += element.in_link * len(decoded)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        role, hidden = _classify_element(tag, attributes)
        if tag not in _INLINE_TAGS:
            to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                tag not in _NON_TEXT_TAGS
                and self._open[self._open[-1].block_depth].tag in to_close
            ):
                self._close_from(self._open[-1].block_depth)
        parent = self._open[-1]
        hidden = hidden or parent.hidden
        is_block = not hidden and (
            tag not in _INLINE_TAGS or role not in (None, CONTENT)
        )
        if is_block:
            self.end_block()
        roles = (
            (*(r for r in parent.roles if r != role), role) if role else parent.roles
        )
        block_depth = (
            len(self._open) if is_block or tag in _NON_TEXT_TAGS else parent.block_depth
        )
        self._elements += 1
        self._depths[tag].append(len(self._open))
        in_link = parent.in_link or tag == "a"
        element_id = (
            parent.number if tag in _GROUPING_TAGS and not role else self._elements
        )
        self._open.append(
            _Element(tag, element_id, roles, hidden, in_link, block_depth)
        )

    def close(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (
            tag not in _INLINE_TAGS or depths[-1] >= self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def end_block(self) -> None:
        if not self._texts:
            return
        raw_text = "".join(self._texts)
        if text := " ".join(raw_text.split()):
            depth = self._open[-1].block_depth
            node = self._open[depth]
            parent = self._open[self._open[max(depth - 1, 0)].block_depth]
            if node.number in self._containers:
                # Treat a bare text node as a sibling of the preceding blocks in its element.
                parent = node
            self._containers.add(parent.number)
            link_share = self._linked / len(raw_text)
            self.blocks.append(
                Block(text, link_share, node.tag, parent.tag, node.roles, parent.number)
            )
        self._texts, self._linked = [], 0

    def _close_from(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth and not self._open[depth].hidden:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _classify_element(tag: str, attributes: str) -> tuple[str | None, bool]:
    """Return the element's role, if any, and whether it is hidden."""
    roles = [_ROLE_BY_WORD.get(tag)]
    hidden = tag in _NON_TEXT_TAGS
    for name, value in _ATTRIBUTE.findall(attributes):
        match name.lower():
            case "class" | "id" | "role":
                roles += _parse_roles(value)
            case "style":
                hidden = hidden or bool(_HIDDEN_STYLE.search(value))
            case "hidden":
                hidden = True
    # In a name such as "post-comments", the non-content role takes precedence.
    return min(filter(None, roles), key=CONTENT.__eq__, default=None), hidden


@lru_cache(maxsize=4096)
def _parse_roles(value: str) -> tuple[str | None, ...]:
    words = _NAME_WORD.findall(_MODIFIER.sub("", value))
    return tuple(_ROLE_BY_WORD.get(word.lower()) for word in words)
