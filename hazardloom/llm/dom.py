"""Parse possibly malformed HTML into flattened trees of block elements and the text runs between them."""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

TEXT, ROOT = "#text", "#root"

# Keywords in a tag name, class, id or role that indicate an element's purpose. Each group is one bit of a node's ``cues``.
CUE_WORDS = {
    "content": "article main content post entry story body text prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc skip links",
    "banner": "header masthead topbar banner logo brand",
    "footer": "footer foot copyright legal colophon contentinfo bottom imprint",
    "sidebar": "aside sidebar side widget rail complementary related recommended popular trending teaser",
    "advert": "ad ads advert advertisement adsbygoogle sponsor sponsored promo",
    "notice": "cookie consent gdpr notice alert modal popup dialog overlay paywall disclaimer",
    "form": "form search login signup subscribe newsletter fieldset",
    "comment": "comment comments reply replies discussion respond responses disqus feedback",
    "social": "share sharing social tags follow",
}
CUE_BITS = {group: 1 << number for number, group in enumerate(CUE_WORDS)}
# Ambiguous cue words that are also common topics, so they can appear in the names of an article's own sections.
TOPIC_WORDS = frozenset(
    "discussion responses feedback reply side rail social share sharing follow related popular legal "
    "search form notice "
    "alert consent brand bottom navigation menu modal links".split()
)
# Flag bits. "firm": a cue word is not a topic word. "styled": a cue appears in a tag, class or role, not just an id.
# "classed": the element has a class. "unknown": a word is not a cue. Every word also sets one higher bit by feature hashing.
FLAG_BITS = {
    name: 1 << number
    for number, name in enumerate(
        ("firm", "styled", "classed", "unknown"), len(CUE_WORDS)
    )
}
HASHED_BITS = [
    1 << number
    for number in range(
        len(CUE_WORDS) + len(FLAG_BITS), len(CUE_WORDS) + len(FLAG_BITS) + 32
    )
]

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_TEXT_BLOCK_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "figcaption",
    "caption",
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# The content of these elements is neither parsed as markup nor rendered as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# The open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""  # a tag and its attributes
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"  # a comment
    r"|[!?/][^>]*+>?)",  # a declaration
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "class|id|role|itemprop|hidden|style", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")
_CUE_BIT_BY_WORD = {
    word: CUE_BITS[group]
    for group, words in CUE_WORDS.items()
    for word in words.split()
}
_COMPOUND_CUE_PATTERN = re.compile(
    "|".join(word for word in _CUE_BIT_BY_WORD if len(word) >= 6)
)


@dataclass
class DomForest:
    """The nodes of several pages in document order. The subtree of node ``i`` is the index range ``[i, ends[i])``.

    An inline ad within a sentence gets its own text run. For runs split this way, ``glue`` holds the separator that
    joins each run to the previous one.
    """

    tags: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    cues: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    glue: dict[int, str] = field(default_factory=dict)

    def add(
        self, tag: str, parent: int, cues: int = 0, text: str = "", link_chars: int = 0
    ) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.ends.append(len(self.tags))
        self.cues.append(cues)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.tags) - 1


class _OpenElement(NamedTuple):
    """An open element. ``block`` is its own node or its nearest block ancestor; ``cues`` come from inline elements."""

    tag: str
    block: int
    is_hidden: bool = False
    is_link: bool = False
    cues: int = 0
    is_block: bool = False


@functools.lru_cache(maxsize=4096)
def _cues(names: str, cue_mark: int = FLAG_BITS["styled"]) -> int:
    bits = 0
    for word in [
        *map(str.lower, _NAME_PART_PATTERN.findall(names)),
        *_COMPOUND_CUE_PATTERN.findall(names.lower()),
    ]:
        bits |= (
            _CUE_BIT_BY_WORD.get(word, FLAG_BITS["unknown"])
            | HASHED_BITS[zlib.crc32(word.encode()) % len(HASHED_BITS)]
        )
        if _CUE_BIT_BY_WORD.get(word, 0) > CUE_BITS["content"]:
            bits |= cue_mark | FLAG_BITS["firm"] * (word not in TOPIC_WORDS)
    return bits


@functools.lru_cache(maxsize=4096)
def _get_tag_cues(tag: str) -> int:
    group_bits = _cues(tag) & sum(CUE_BITS.values())
    return group_bits | (FLAG_BITS["firm"] | FLAG_BITS["styled"]) * (
        group_bits > CUE_BITS["content"]
    )


def _parse_attributes(source: str) -> tuple[int, bool]:
    """Return the cue bitmask for an element's attributes and whether they hide the element."""
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(source):
        return 0, False
    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }
    class_cues = _cues(
        " ".join(attributes.get(name, "") for name in ("class", "role", "itemprop"))
    )
    cues = (
        class_cues
        | FLAG_BITS["classed"] * bool(class_cues)
        | _cues(attributes.get("id", ""), 0)
    )
    return (
        cues,
        "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None,
    )


def _unescape_html(text: str) -> str:
    """Decode character references, first truncating long numeric ones that could exceed Python's integer digit limit."""
    return (
        html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#0\1", text))
        if "&" in text
        else text
    )


class _PageParser:
    def __init__(self, forest: DomForest) -> None:
        self._forest = forest
        self._stack = [_OpenElement(ROOT, forest.add(ROOT, -1), is_block=True)]
        self._places: defaultdict[str, list[int]] = defaultdict(list, {ROOT: [0]})
        self._start_run()

    def read(self, page: str) -> None:
        position, unclosed_tags = 0, set()
        while match := _MARKUP_PATTERN.search(page, position):
            if match.start() > position:
                self._add_text(page[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not (
                attributes.endswith("/")
                and (tag in unclosed_tags or self._places.get("svg"))
            ):
                # Browsers ignore a self-closing slash on raw text elements. Honor it only if there is no end tag.
                if end_match := _RAW_TEXT_END_PATTERNS[tag].search(page, position):
                    position = end_match.end()
                elif attributes.endswith("/"):
                    unclosed_tags.add(tag)
                else:
                    position = len(page)
            else:
                self._start_tag(tag, attributes)
        self._add_text(page[position:])
        self._close_from(0)

    def _start_run(self) -> None:
        self._run, self._run_links, self._run_cues, self._after_break = [], 0, -1, False
        self._glue: str | None = None

    def _add_text(self, source: str) -> None:
        top = self._stack[-1]
        if top.is_hidden:
            return
        text = _unescape_html(source)
        n_chars = len(text.strip())
        if (
            n_chars
            and self._run_cues != -1
            and (self._run_cues ^ top.cues) & CUE_BITS["advert"]
        ):
            separator = " " * "".join(self._run)[-1].isspace()
            self._end_run()
            self._glue = separator or " " * text[0].isspace()
        self._run.append(text)
        if n_chars:
            self._run_links += n_chars * top.is_link
            self._run_cues &= top.cues
            self._after_break = False

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                n_link_chars = min(self._run_links, len(text))
                node = self._forest.add(
                    TEXT, self._stack[-1].block, self._run_cues, text, n_link_chars
                )
                if self._glue is not None:
                    self._forest.glue[node] = self._glue
            self._start_run()

    def _is_block(self, tag: str) -> bool:
        """A custom element, whose name has a hyphen, is a block unless it stands amid text."""
        is_within_text = (
            self._run_cues != -1
            or self._forest.tags[self._stack[-1].block] in _TEXT_BLOCK_TAGS
        )
        return tag in _BLOCK_TAGS or ("-" in tag and not is_within_text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _RAW_TEXT_END_PATTERNS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self._end_run()
            elif tag == "br":
                self._add_text(" ")
                self._after_break = True
            return
        if is_block := self._is_block(tag):
            self._end_run()
            while (
                open_tag := self._forest.tags[self._stack[-1].block]
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._places[open_tag][-1])
        elif tag == "a":
            self._end_tag(tag)
        elif _SELF_CLOSING_PATTERN.search(attributes):
            return
        top = self._stack[-1]
        cues, is_hidden = _parse_attributes(attributes)
        is_hidden = is_hidden or top.is_hidden or tag in _NON_PROSE_TAGS
        self._places[tag].append(len(self._stack))
        if is_block:
            node = self._forest.add(tag, top.block, cues | _get_tag_cues(tag))
            self._stack.append(
                _OpenElement(tag, node, is_hidden, top.is_link, is_block=True)
            )
        else:
            is_link = top.is_link or tag == "a"
            self._stack.append(
                _OpenElement(
                    tag,
                    top.block,
                    is_hidden,
                    is_link,
                    top.cues | cues | _get_tag_cues(tag),
                )
            )

    def _end_tag(self, tag: str) -> None:
        stack_indices = self._places.get(tag)
        if not stack_indices:
            if tag == "p":
                self._end_run()
        elif (
            (element := self._stack[stack_indices[-1]]).is_block
            or tag in _NON_PROSE_TAGS
            or element.block == self._stack[-1].block
        ):
            self._close_from(stack_indices[-1])

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            tag, block, *_, is_block = self._stack[-1]
            if is_block:
                self._end_run()
                self._forest.ends[block] = len(self._forest.ends)
            self._stack.pop()
            self._places[tag].pop()


def parse_pages(pages: list[str]) -> DomForest:
    """Parse each page into a tree, in linear time and with no limit on nesting depth.

    Character references are decoded, and whitespace within a text run is collapsed to a single space. One ``<br>``
    becomes a space, and two in a row end the run. Scripts, styles, comments, form controls and hidden elements
    produce no text.
    """
    forest = DomForest()
    for page in pages:
        _PageParser(forest).read(page.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    return forest
