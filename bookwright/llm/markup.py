"""Extract the visible text of an HTML page as blocks, each with its position and a role inferred from the markup.

Parsing accepts any input, including unclosed, doubly closed or truncated tags, and runs in linear time.
"""

import html
import re
from collections import defaultdict
from collections.abc import Container, Sequence
from enum import IntEnum
from typing import NamedTuple

from xxhash import xxh3_64_intdigest


class Role(IntEnum):
    """A block's classification based on its page alone. The body is the headings plus the slot with the most text."""

    ARTICLE = 1  # Body text inside article markup.
    INSET = 2  # Any other text inside article markup.
    BODY = 3  # Body text on a page without article markup.
    MARGIN = 4  # Any other text on such a page.
    FURNITURE = 5  # Boilerplate: marked up as a menu, ad or similar, or located outside the content zone.


class Block(NamedTuple):
    """Unescaped, whitespace-normalized text. Blocks under the same path of elements and classes share a ``slot``.

    ``bounds`` holds the start and end offset of each text fragment in the page, so `block_text` can rebuild the text.
    """

    text: str
    slot: int
    role: Role
    bounds: Sequence[int] = ()


# Element names and ARIA roles from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BLOCK_TAGS = _HEADING_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure".split()
)
_BLOCK_TAGS |= set(
    "form header hgroup hr html legend li main ol p pre section summary table tbody td tfoot th".split()
)
_BLOCK_TAGS |= set("thead tr ul".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog menu menubar navigation search".split()
)

# Keywords commonly found in class names and ids.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe toolbar""".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_LAYOUT_WORDS = set("has no with without category tag".split())

# Number of a headline's ancestors to search for article markup.
_HEADLINE_DEPTH = 6
# Wrappers sit near the root of the DOM. Limiting the search depth keeps parsing linear.
_WRAPPER_DEPTH = 40
# Per-task tag cache limits: max entries and max tag length. Caching helps because a site's pages repeat their tags.
_REMEMBERED_TAGS, _REMEMBERED_CHARS = 4096, 200
_tag_cache: dict[tuple, tuple] = {}

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    rf"|(?P<raw>{'|'.join(_RAW_TEXT_TAGS)})(?![^\s/>]).*?(?:</(?P=raw)(?![^\s/>])[^>]*+>?|\Z)"
    rf"|(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_TAG_REST})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|itemprop|role|style")
_OPEN_SENTENCE = re.compile(r"[\w,(]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python's integer string conversion limit rejects numbers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class _Zone(IntEnum):
    UNSEEN = 0
    FURNITURE = 1
    # Some sites wrap the whole page in a form, so a form may contain explicitly marked-up content.
    FORM = 2
    PLAIN = 3
    MAIN = 4
    ARTICLE = 5


class _Element(NamedTuple):
    name: str
    zone: _Zone
    block_name: str
    slot: int
    place: int
    attributes: dict[str, str]


# One (text, element the text starts in, bounds) tuple per block.
_Texts = list[tuple[str, _Element, list[int]]]


def page_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks in page order. Line breaks count as whitespace."""
    blocks = _parse_page(page)
    content_zone = _select_content_zone(blocks)
    chars_by_slot = defaultdict(int)
    for text, element, _ in blocks:
        chars_by_slot[element.slot] += len(text) * (element.zone >= content_zone)
    body_slot = max(chars_by_slot, key=chars_by_slot.get, default=None)

    def classify_role(element: _Element) -> Role:
        if element.zone < (
            _Zone.PLAIN
            if element.block_name == "h1" and not has_headline
            else content_zone
        ):
            return Role.FURNITURE
        if element.slot == body_slot or element.block_name in _HEADING_TAGS:
            return Role.ARTICLE if content_zone == _Zone.ARTICLE else Role.BODY
        return Role.INSET if content_zone == _Zone.ARTICLE else Role.MARGIN

    has_headline = any(
        element.block_name == "h1" and element.zone >= content_zone
        for _, element, _ in blocks
    )
    return [
        Block(text, element.slot, classify_role(element), bounds)
        for text, element, bounds in blocks
    ]


def block_text(page: str, bounds: Sequence[int]) -> str:
    """Rebuild a block's text from its bounds without reparsing the page. An empty fragment is a line break."""
    fragments = [
        _unescape_html(page[start:end] or " ")
        for start, end in zip(bounds[::2], bounds[1::2])
    ]
    return " ".join("".join(fragments).split())


def _parse_page(page: str) -> _Texts:
    """Parse a page into blocks. If its article is nested in boilerplate, retry with those ancestors as plain wrappers.

    This happens when a wrapper is named after the layout, such as ``sidebar-left``, or a menu is never closed.
    """

    def count_content_chars(blocks: _Texts) -> int:
        return sum(
            len(text) for text, element, _ in blocks if element.zone >= _Zone.PLAIN
        )

    parser = _PageParser()
    blocks = parser.read(page)
    if not parser.suspects or any(
        element.block_name == "h1" and element.zone >= _Zone.PLAIN
        for _, element, _ in blocks
    ):
        return blocks
    reparsed_blocks = _PageParser(wrappers=parser.suspects).read(page)
    return (
        reparsed_blocks
        if count_content_chars(reparsed_blocks) > 2 * count_content_chars(blocks)
        else blocks
    )


def _select_content_zone(blocks: _Texts) -> _Zone:
    """Return the narrowest zone that contains a headline or over a third of the text, which rules out teasers."""
    n_chars = sum(
        len(text) for text, element, _ in blocks if element.zone >= _Zone.PLAIN
    )
    for zone in (_Zone.ARTICLE, _Zone.MAIN):
        zone_blocks = [
            (len(text), element.block_name)
            for text, element, _ in blocks
            if element.zone >= zone
        ]
        if 3 * sum(size for size, _ in zone_blocks) > n_chars or any(
            name == "h1" for _, name in zone_blocks
        ):
            return zone
    return _Zone.PLAIN


class _PageParser:
    """Tracks a page's stack of open elements and collects each block's text with the element it starts in.

    Elements are identified by their offset in the page. ``suspects`` holds those enclosing the first marked-up article
    whose headline is inside boilerplate. ``wrappers`` are not treated as boilerplate, regardless of tag or class name.
    """

    def __init__(self, wrappers: Container[int] = ()) -> None:
        self.suspects: set[int] = set()
        self._wrappers = wrappers
        self._open = [_Element("", _Zone.PLAIN, "", 0, -1, {})]
        self._n_open = defaultdict(int)
        self._texts: _Texts = []
        self._pieces: list[str] = []
        self._bounds: list[int] = []
        self._holder = self._open[0]
        self._has_links = self._has_other_words = False
        self._n_article_paragraphs = 0

    def read(self, page: str) -> _Texts:
        cursor = 0
        for tag in _MARKUP.finditer(page):
            start, end = tag.span()
            if start > cursor:
                self._add_text(page[cursor:start], cursor, start)
            cursor = end
            if name := (tag["name"] or "").lower():
                if self._pieces and name in _BLOCK_TAGS:
                    self._end_block()
                if name == "br":
                    self._add_text(" ", start, start)
                elif tag["closes"]:
                    self._close(name)
                else:
                    self._start(name, tag["attributes"], start)
        self._add_text(page[cursor:], cursor, len(page))
        self._end_block()
        return self._texts

    def _add_text(self, text: str, start: int, end: int) -> None:
        if (
            not text
            or self._open[-1].zone == _Zone.UNSEEN
            or (text.isspace() and not self._pieces)
        ):
            return
        if not self._pieces:
            self._holder, self._has_links, self._has_other_words = (
                self._open[-1],
                False,
                False,
            )
        self._pieces.append(_unescape_html(text))
        self._bounds += start, end
        if self._n_open["a"]:
            self._has_links = True
        elif not self._has_other_words:
            self._has_other_words = any(map(str.isalnum, self._pieces[-1]))

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._holder
            has_only_links = self._has_links and not self._has_other_words
            is_menu = (
                has_only_links
                and element.zone < _Zone.MAIN
                and element.block_name != "h1"
            )
            self._texts.append(
                (
                    text,
                    element._replace(zone=_Zone.FURNITURE) if is_menu else element,
                    self._bounds,
                )
            )
            self._n_article_paragraphs += (
                element.zone == _Zone.ARTICLE and element.block_name == "p"
            )
        self._pieces, self._bounds = [], []

    def _start(self, name: str, attributes: str, offset: int) -> None:
        while name in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_name, ()):
            self._close(self._open[-1].block_name)
        if name in _VOID_TAGS or (name in _NON_TEXT_TAGS and attributes.endswith("/")):
            return
        parent = self._open[-1]
        relevant_attrs = (
            attributes
            if attributes and _RELEVANT_ATTRIBUTE.search(attributes.lower())
            else ""
        )
        classify = (
            _classify_tag_cached
            if len(name) + len(relevant_attrs) <= _REMEMBERED_CHARS
            else _classify_tag
        )
        zone, selector, parsed_attrs = classify(
            name,
            relevant_attrs,
            parent.zone,
            self._n_open["pre"] + self._n_open["code"] > 0,
        )
        if zone == _Zone.FURNITURE < parent.zone and offset in self._wrappers:
            zone = _Zone.ARTICLE if name == "article" else parent.zone
        elif (
            name == "article" and zone == _Zone.ARTICLE and self._lists_comments(parent)
        ):
            zone = _Zone.FURNITURE
        elif name == "h1" and zone == _Zone.FURNITURE and not self.suspects:
            self._suspect_wrappers()
        elif (
            name == "a"
            and zone == _Zone.FURNITURE < parent.zone
            and self._is_within_sentence()
        ):
            zone = parent.zone
        if name in _BLOCK_TAGS:
            self._open.append(
                _Element(
                    name,
                    zone,
                    name,
                    xxh3_64_intdigest(selector, parent.slot),
                    offset,
                    parsed_attrs,
                )
            )
        else:
            # Inline boilerplate cannot be classified as a separate block, so omit it from the surrounding text.
            zone = _Zone.UNSEEN if zone < parent.zone else zone
            self._open.append(
                _Element(
                    name, zone, parent.block_name, parent.slot, offset, parsed_attrs
                )
            )
        self._n_open[name] += 1

    def _close(self, name: str) -> None:
        n_remaining = self._n_open[name] - 1
        while self._n_open[name] > max(n_remaining, 0):
            element = self._open.pop()
            self._n_open[element.name] -= 1
            # A semantic boilerplate element with an explicit end tag is real boilerplate, not a wrapper.
            if (
                element.place in self.suspects
                and element.name == name
                and _is_semantic_boilerplate(element)
            ):
                self.suspects.clear()

    def _is_within_sentence(self) -> bool:
        """Return whether the text so far ends mid-sentence, so a link here continues it regardless of its class."""
        return bool(
            self._pieces
            and self._has_other_words
            and _OPEN_SENTENCE.search(self._pieces[-1].rstrip()[-1:])
        )

    def _lists_comments(self, parent: _Element) -> bool:
        """Detect a section or list after an article's paragraphs, where the HTML standard treats articles as comments."""
        return (
            parent.zone == _Zone.ARTICLE
            and parent.name in ("section", "li")
            and self._n_article_paragraphs > 1
        )

    def _suspect_wrappers(self) -> None:
        for depth in reversed(range(len(self._open))[-_HEADLINE_DEPTH:]):
            element = self._open[depth]
            if (
                element.name == "article"
                or _classify_zone(element.name, element.attributes, _Zone.PLAIN)
                >= _Zone.MAIN
            ):
                self.suspects = {
                    ancestor.place
                    for ancestor in self._open[: min(depth + 1, _WRAPPER_DEPTH)]
                }
                return


def _is_semantic_boilerplate(element: _Element) -> bool:
    return (
        element.name in (*_BOILERPLATE_TAGS, "header")
        or element.attributes.get("role", "").lower() in _BOILERPLATE_ROLES
    )


def _classify_tag(
    name: str, attributes: str, around: _Zone, is_code: bool
) -> tuple[_Zone, bytes, dict[str, str]]:
    """Return a start tag's zone, the ``tag.class`` selector hashed into its slot, and its parsed attributes."""
    parsed_attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    first_class = (
        re.match(r"[^\s0-9]*", parsed_attrs.get("class", "").strip())[0]
        if name != "body"
        else ""
    )
    # Ignore attributes inside code, where syntax highlighters use class names such as "comment".
    return (
        _classify_zone(name, {} if is_code else parsed_attrs, around),
        f"{name}.{first_class}".encode(),
        parsed_attrs,
    )


def _classify_tag_cached(*tag: object) -> tuple[_Zone, bytes, dict[str, str]]:
    """Memoize `_classify_tag`. Unlike ``lru_cache``, this can be serialized to executors that lack this module."""
    if (result := _tag_cache.get(tag)) is None:
        if len(_tag_cache) >= _REMEMBERED_TAGS:
            _tag_cache.clear()
        result = _tag_cache[tag] = _classify_tag(*tag)
    return result


def _classify_zone(name: str, attributes: dict[str, str], around: _Zone) -> _Zone:
    role = attributes.get("role", "").lower()
    words = set()
    if around == _Zone.UNSEEN or name in _NON_TEXT_TAGS:
        return _Zone.UNSEEN
    if attributes and name not in ("html", "body"):
        if "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "").lower()
        ):
            return _Zone.UNSEEN
        words = _tokenize_names(
            f"{attributes.get('class', '')} {attributes.get('id', '') * (name not in _HEADING_TAGS)}"
        )
    if "main" in (name, role):
        return max(around, _Zone.MAIN)
    is_site_header = (
        (name == "header" or "header" in words)
        and around < _Zone.MAIN
        and not words & _CONTENT_WORDS
    )
    if (
        around == _Zone.FURNITURE
        or name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or is_site_header
    ):
        return _Zone.FURNITURE
    if words & _BOILERPLATE_WORDS:
        return _Zone.FURNITURE
    if "article" in (name, role) or attributes.get("itemprop") == "articleBody":
        return _Zone.ARTICLE
    if name == "form":
        return _Zone.FORM
    return max(around, _Zone.MAIN) if words & _CONTENT_WORDS else around


def _tokenize_names(names: str) -> set[str]:
    """Split class names and ids into words, skipping names like ``has-sidebar`` that only describe the layout."""
    tokenized_names = (
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        for name in names.split()
    )
    return {
        word
        for words in tokenized_names
        if _LAYOUT_WORDS.isdisjoint(words)
        for word in words
    }


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
