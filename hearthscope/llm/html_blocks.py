"""Parse HTML into leaf text blocks and build feature vectors from their tag paths and hashed words."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

# HTML elements grouped by how they are rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset("audio canvas datalist object svg template video".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup svg time tt u var wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
    "body": ("head",),
}

# Tags with a dedicated bit in the path vector.
_PATH_TAGS = (
    "article aside blockquote button caption dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header label "
    "li main nav ol option p pre section table td th ul"
).split()
# Keywords in tags, classes, ids and roles that commonly identify a page part. Each part has a bit in the path vector.
PART_NAMES = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip toolbar",
    "header": "header logo masthead topbar",
    "footer": "colophon contentinfo copyright footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo promoted sponsor sponsored",
    "form": "button fieldset form label login newsletter search select signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "sharing": "follow share sharing social",
}
_BIT_POSITIONS = {
    name: bit
    for bit, name in enumerate([*(f"<{tag}>" for tag in _PATH_TAGS), *PART_NAMES])
}
_PART_BY_WORD = {
    word: part for part, words in PART_NAMES.items() for word in words.split()
}
# Longer keywords also match as substrings, as in `commentlist` or `leftsidebar`.
_LONG_PART_WORD = re.compile("|".join(word for word in _PART_BY_WORD if len(word) >= 6))

# Any other name is hashed into the remaining bits of the vector.
PATH_BITS = 96
WORD_BUCKETS = 128
# Down-weight word features to avoid overfitting to the training texts.
_WORD_WEIGHT = 0.1
N_FEATURES = 2 * PATH_BITS + WORD_BUCKETS + 3

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as `has-sidebar` or `tag-social` describe the page, not the element they are set on.
_STATE_NAME = re.compile(
    r"(?<![\w-])(?:category|has|hide|is|no|show|tag|with|without)[-_][\w-]+",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def path_bits(*names: str) -> int:
    """Return the path bitmask for the given tags (written as `<tag>`) and page parts."""
    return sum(1 << _BIT_POSITIONS[name] for name in names)


class Block(NamedTuple):
    """Text between two block-level tags. `inner_path` covers only the nearest article or main element and below."""

    text: str
    path: int
    inner_path: int
    linked_share: float


class _Element(NamedTuple):
    tag: str
    path: int
    inner_path: int
    hidden: bool
    linked: bool
    block_depth: int


def extract_leaf_blocks(page: str) -> list[Block]:
    """Extract visible text blocks from possibly malformed HTML, decoding entities and collapsing whitespace."""
    open_elements = _OpenElements()
    for text, tag, attributes in _tokenize_html(page):
        if text:
            open_elements.add_text(text)
        if tag and attributes is None:
            open_elements.close(tag)
        elif tag:
            open_elements.open(tag, attributes)
    open_elements.end_block()
    return open_elements.blocks


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Return one feature row per block: both tag paths, hashed words, length, link density and a final-period flag."""
    paths = b"".join(
        (block.path << PATH_BITS | block.inner_path).to_bytes(PATH_BITS // 4, "big")
        for block in blocks
    )
    words = [block.text.lower().encode().split() for block in blocks]
    n_words = np.fromiter(map(len, words), np.int64)
    buckets = (
        np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.int64)
        % WORD_BUCKETS
    )
    flat_indices = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, n_words) + buckets
    counts = np.bincount(flat_indices, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return np.hstack(
        [
            np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(-1, 2 * PATH_BITS),
            _WORD_WEIGHT * np.sqrt(counts / n_words[:, None]),
            np.minimum(np.log(n_words) / 4, 1)[:, None],
            np.reshape(
                [(block.linked_share, block.text.endswith(".")) for block in blocks],
                (-1, 2),
            ),
        ],
        dtype=np.float32,
    )


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield each run of text with the tag that follows it and that tag's attributes (None for an end tag)."""
    position = 0
    while match := _MARKUP.search(page, position):
        text = page[position : match.start()]
        tag = (match["tag"] or "").lower()
        position = match.end()
        if tag in _RAW_TEXT_TAGS:
            if not match["closes"] and not match["attributes"].endswith("/"):
                end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    page, position
                )
                position = end_tag.start() if end_tag else len(page)
            tag = ""
        yield text, tag, None if match["closes"] else match["attributes"]
    yield page[position:], "", None


class _OpenElements:
    """The stack of open elements. A block's path is the intersection of the paths of all its text nodes."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", 0, 0, False, False, 0)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._path = self._inner_path = -1
        self._n_linked = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.hidden:
            return
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self._texts.append(text)
        if text and not text.isspace():
            self._path &= element.path
            self._inner_path &= element.inner_path
            self._n_linked += len(text.strip()) * element.linked

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(
                        text,
                        self._path,
                        self._inner_path,
                        min(1.0, self._n_linked / len(text)),
                    )
                )
            self._texts, self._path, self._inner_path, self._n_linked = [], -1, -1, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
            while (block := self._stack[self._stack[-1].block_depth]).tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(block.block_depth)
        elif tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            return
        bits, hidden, linked = _classify_element(tag, attributes)
        parent, depth = self._stack[-1], len(self._stack)
        inner_path = bits if tag in ("article", "main") else bits | parent.inner_path
        block_depth = parent.block_depth if tag in _INLINE_TAGS else depth
        self._depths[tag].append(depth)
        self._stack.append(
            _Element(
                tag,
                bits | parent.path,
                inner_path,
                hidden or parent.hidden,
                linked or parent.linked,
                block_depth,
            )
        )

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        depths = self._depths[tag]
        # An unmatched inline end tag must not close its enclosing block.
        if depths and (
            tag not in _INLINE_TAGS
            or tag in _NON_TEXT_TAGS
            or depths[-1] > self._stack[-1].block_depth
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _classify_element(tag: str, attributes: str) -> tuple[int, bool, bool]:
    """Return an element's own path bits, whether it is hidden, and whether it is a link."""
    # Classes, ids and roles on these two tags describe the whole page, not a part of it.
    if tag in ("html", "body"):
        return 0, False, False
    bits = 1 << _BIT_POSITIONS[name] if (name := f"<{tag}>") in _BIT_POSITIONS else 0
    if tag in _PART_BY_WORD:
        bits |= 1 << _BIT_POSITIONS[_PART_BY_WORD[tag]]
    if not attributes:
        return bits, tag in _NON_TEXT_TAGS, False
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = _STATE_NAME.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    for word in _NAME_WORD.findall(names):
        bits |= 1 << _hash_bit_position(word.lower())
    hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    return bits, hidden, tag == "a" and "href" in values


def _hash_bit_position(word: str) -> int:
    if word not in _PART_BY_WORD and (match := _LONG_PART_WORD.search(word)):
        word = match[0]
    if word in _PART_BY_WORD:
        return _BIT_POSITIONS[_PART_BY_WORD[word]]
    return len(_BIT_POSITIONS) + zlib.crc32(word.encode()) % (
        PATH_BITS - len(_BIT_POSITIONS)
    )
