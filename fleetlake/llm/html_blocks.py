"""Parse an HTML page into leaf blocks: the runs of visible text between block-level tags."""

import html
import re
from collections import defaultdict
from functools import lru_cache, reduce
from operator import and_, or_
from typing import NamedTuple

# Traits a block inherits from its tag path, each mapped to the tags and the class, id or role keywords that set it.
# Order matters: the traits before "article" mark boilerplate.
TRAITS = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip",
    ),
    "header": ("header", "header masthead topbar logo"),
    "footer": ("footer", "footer foot contentinfo copyright colophon legal"),
    "sidebar": ("aside", "aside sidebar side rail widget widgets complementary"),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert popup modal dialog disclaimer paywall",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored",
    ),
    "form": ("form fieldset button", "form search login signup subscribe newsletter"),
    "comments": ("", "comment comments reply replies respond responses discussion"),
    "teaser": ("", "related recommended popular trending share sharing social tags"),
    "article": ("article", "article post entry story"),
    "main": ("main", "main content"),
    "headline": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
    "paragraph": ("p", ""),
    "item": ("li dt dd", ""),
    "cell": ("td th", ""),
    "quote": ("blockquote pre figcaption caption", ""),
    "link": ("a", ""),
}
TRAIT_BITS = {trait: 1 << position for position, trait in enumerate(TRAITS)}
BOILERPLATE_MASK = TRAIT_BITS["article"] - 1
TAG_BITS = {
    tag: TRAIT_BITS[trait]
    for trait, (tags, _) in TRAITS.items()
    for tag in tags.split()
}
WORD_BITS = {
    word: TRAIT_BITS[trait]
    for trait, (_, words) in TRAITS.items()
    for word in words.split()
}

# HTML element categories.
CONTAINER_TAGS = frozenset(
    "html body div section article main nav header footer aside form dialog center td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol menu li dl dt dd table caption thead tbody tfoot tr th blockquote pre "
    "figure figcaption details summary address fieldset legend button br hr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Names such as has-sidebar or tag-advertising describe an element's contents or topic rather than its role.
IGNORED_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)

# Python's int() rejects decimal strings with thousands of digits, and a valid code point has at most seven.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{8,})")


class Block(NamedTuple):
    """A text block with its tag path's ``traits``. ``left`` and ``entered`` count containers since the last block."""

    text: str
    traits: int
    link_share: float
    container: int
    left: int
    entered: int


class _OpenElement(NamedTuple):
    tag: str
    traits: int
    unseen: bool
    block_place: int
    container: int
    depth: int


def parse_leaf_blocks(page: str) -> list[Block]:
    """Parse possibly malformed HTML into blocks, decoding character references and collapsing whitespace."""
    parser, position = _BlockParser(), 0
    for markup in MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes, position)
    parser.text(page[position:])
    parser.end_block()

    # An element that wraps the whole page, such as a form, must not mark the article as boilerplate.
    traits = [block.traits for block in parser.blocks]
    if (
        wrapper_traits := reduce(and_, traits, BOILERPLATE_MASK) & ~TRAIT_BITS["header"]
    ) and any(mask & TRAIT_BITS["headline"] for mask in traits):
        return [
            block._replace(traits=block.traits & ~wrapper_traits)
            for block in parser.blocks
        ]
    return parser.blocks


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's own trait bitmask and whether it is hidden."""
    attrs = {
        name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = (
        tag in NON_TEXT_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    names = (
        ""
        if tag in ("html", "body")
        else " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    words = NAME_TOKEN_PATTERN.findall(IGNORED_NAME_PATTERN.sub("", names))
    traits = reduce(
        or_, (WORD_BITS.get(word.lower(), 0) for word in words), TAG_BITS.get(tag, 0)
    )
    return (
        traits & ~(TRAIT_BITS["article"] | TRAIT_BITS["main"])
        if traits & BOILERPLATE_MASK
        else traits
    ), is_hidden


class _BlockParser:
    def __init__(self):
        self.path = [_OpenElement("", 0, False, 0, 0, 0)]
        self.places: dict[str, list[int]] = defaultdict(lambda: [0])
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.traits, self.letters, self.linked = -1, 0, 0
        self.last_depth = self.least_depth = 0

    def text(self, raw: str) -> None:
        current = self.path[-1]
        if current.unseen:
            return
        if "&" in raw:
            raw = html.unescape(
                OVERLONG_CHARREF_PATTERN.sub(
                    lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw
                )
            )
        self.parts.append(raw)
        if raw and not raw.isspace():
            self.traits &= current.traits
            self.letters += len(raw)
            self.linked += len(raw) if current.traits & TRAIT_BITS["link"] else 0

    def start(self, tag: str, attributes: str, position: int) -> None:
        if tag in BLOCK_TAGS and not self.path[-1].unseen:
            self.end_block()
        if tag in VOID_TAGS or (tag in NON_TEXT_TAGS and attributes.endswith("/")):
            return
        if tag in BLOCK_TAGS and tag != "button":
            self._close(self.places["p"][-1])
        if tag in IMPLIED_END_TAGS:
            close_idx, scope_idx = (
                max(self.places[name][-1] for name in tag_names)
                for tag_names in IMPLIED_END_TAGS[tag]
            )
            self._close(close_idx if close_idx > scope_idx else 0)
        parent, stack_idx, (traits, is_hidden) = (
            self.path[-1],
            len(self.path),
            _classify_element(tag, attributes),
        )
        inherited = (
            parent.traits & ~BOILERPLATE_MASK if tag == "main" else parent.traits
        )
        container = (
            (position, parent.depth + 1)
            if tag in CONTAINER_TAGS
            else (parent.container, parent.depth)
        )
        block_idx = (
            stack_idx if tag in BLOCK_TAGS and not parent.unseen else parent.block_place
        )
        self.places[tag].append(stack_idx)
        self.path.append(
            _OpenElement(
                tag,
                inherited | traits,
                parent.unseen or is_hidden,
                block_idx,
                *container,
            )
        )

    def end(self, tag: str) -> None:
        stack_idx = self.places[tag][-1]
        if tag in BLOCK_TAGS:
            if not self.path[stack_idx].unseen:
                self.end_block()
            self._close(stack_idx)
        elif stack_idx > self.path[-1].block_place:
            self._close(stack_idx)

    def end_block(self) -> None:
        if self.letters:
            current = self.path[-1]
            text = " ".join("".join(self.parts).split())
            depth_changes = (
                self.last_depth - self.least_depth,
                current.depth - self.least_depth,
            )
            self.blocks.append(
                Block(
                    text,
                    self.traits,
                    self.linked / self.letters,
                    current.container,
                    *depth_changes,
                )
            )
            self.last_depth = self.least_depth = current.depth
            self.traits, self.letters, self.linked = -1, 0, 0
        self.parts.clear()

    def _close(self, stack_idx: int) -> None:
        """Close the element at ``stack_idx`` and all its open descendants. Index 0 is a no-op."""
        if stack_idx:
            while len(self.path) > stack_idx:
                self.places[self.path.pop().tag].pop()
            self.least_depth = min(self.least_depth, self.path[-1].depth)
