"""Parse an HTML page with browser-like error tolerance and score its containers for main content extraction."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import groupby, takewhile
from operator import attrgetter

from xxhash import xxh3_64_intdigest

# Tag names, grouped by their role in the HTML standard.
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article body center div form html main section td".split())
_LIST_TAGS = set("dl ol ul".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_OTHER_BLOCK_TAGS = (
    "address aside blockquote br caption dd details dialog dt fieldset figcaption figure footer header hgroup hr "
    "legend li menu nav p pre summary table tbody tfoot th thead tr"
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS | _LIST_TAGS | _HEADING_TAGS | set(_OTHER_BLOCK_TAGS.split())
)

# The open blocks that each start tag implicitly closes. Any block start tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(_HEADING_TAGS, {"p", *_HEADING_TAGS}),
}

# Tags, and keywords in class, id, role and itemprop attributes, that indicate boilerplate or main content.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion foot footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())

# Class names containing one of these words describe an element's state or topic, e.g. "has-sidebar".
_QUALIFIERS = set(
    "category closed disabled enabled has is no open tag with without".split()
)

# Boilerplate hints that also appear on page-level layout wrappers, e.g. "sidebar-left".
_LAYOUT_HINTS = set("form menu nav sidebar".split())

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*>?
      | <({_RAW_TEXT_TAGS})(?=[\s>])[^>]*+(?<!/)(?:>.*?(?:</\1\s*>|\Z)|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | ([^<]+|<)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|itemprop|hidden|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<![A-Za-z0-9])\d+|\d{3,}")

# The fraction of a container's weight propagated to its parent, and the score multiplier per content signal.
_SCORE_DECAY = 0.4
_SCORE_BONUS = 2.0

# Minimum length of a lead paragraph. Shorter text after a title is treated as a date or byline.
_PARAGRAPH_CHARS = 40

_LINK_SEPARATORS = " \t\r\n|·•»/"


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with statistics aggregated over its subtree after parsing."""

    tag: str
    parent: Element | None
    names: str = ""  # class names and id
    furniture: bool = False
    marked: bool = False  # its tag or attributes indicate main content
    header: bool = False
    framed: bool = False  # this element or an ancestor has boilerplate hints
    excluded: bool = False  # those hints rule out a page-level layout wrapper
    path_hash: int = 0
    chars: int = 0  # text length, excluding links and boilerplate
    heading_chars: int = 0
    links: int = 0
    listed_links: int = 0  # number of links in link-only child lists
    titled: bool = False
    leads: bool = False  # contains the first paragraph after a title
    has_blocks: bool = False
    holds_main: bool = False
    weight: float = 0.0

    @property
    def is_container(self) -> bool:
        """Whether this is a main content candidate. A plain ``div`` with only inline content counts as a paragraph."""
        return self.tag in _CONTAINER_TAGS and (
            self.tag != "div" or self.has_blocks or self.marked
        )

    @property
    def score(self) -> float:
        """Heuristic score of how likely this element is to be the main content container."""
        return self.weight * _SCORE_BONUS ** (self.marked + self.leads)

    @property
    def step(self) -> str:
        """The element's path segment: its tag, class names and id, with page-specific numbers masked."""
        return self.tag + _SERIAL_NUMBER.sub("*", self.names)

    @property
    def path(self) -> str:
        """The selector-like path of containers from the outermost one down to this element."""
        segments, element = [], self
        while element.parent:
            if element.tag in _CONTAINER_TAGS:
                segments.append(element.step)
            element = element.parent
        return " > ".join(reversed(segments))


class Page:
    """A parsed page: its elements in document order and its text runs, each with a block index."""

    def __init__(self, html: str) -> None:
        self._elements = [Element("html", None)]
        self._runs: list[tuple[int, Element, str]] = []
        self._open = self._elements[0]
        self._open_blocks = [self._open]
        self._open_tags: Counter[str] = Counter()
        self._read(html)
        self._open_frame()
        self._add_up()

    def best_container(self, path_hashes: list[int] | None = None) -> Element:
        """Return the highest-scoring container for the first matching path hash, falling back to the best overall."""
        for path_hash in path_hashes or ():
            if matches := [
                element for element in self._elements if element.path_hash == path_hash
            ]:
                return max(
                    (element for element in matches if element.tag in _CONTAINER_TAGS),
                    key=attrgetter("score"),
                )
        containers = (
            element
            for element in self._readable({self._elements[0]})
            if element.is_container
        )
        best = ancestor = max(containers, key=attrgetter("score"))
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        return ancestor or best

    def text_of(self, container: Element) -> str:
        """Extract non-boilerplate text from the container, its matching siblings and its title, one line per block."""
        roots = {container}
        if container.names or container.tag == "section":
            siblings = (
                node
                for node in self._elements
                if node.parent is container.parent and not node.furniture
            )
            roots |= {
                node
                for node in siblings
                if (node.tag, node.names) == (container.tag, container.names)
            }
        included = self._readable(
            roots if container.titled else roots | self._title_before(container)
        )
        blocks = groupby(
            (run for run in self._runs if run[1] in included), key=lambda run: run[0]
        )
        lines = (
            " ".join("".join(unescape(text) for _, _, text in runs).split())
            for _, runs in blocks
        )
        return "\n".join(filter(None, lines))

    def _title_before(self, container: Element) -> set[Element]:
        """Find the last ``h1`` before the container within its parent. If that is ``body``, only siblings qualify."""
        parent = container.parent
        preceding = takewhile(
            lambda element: element is not container, self._readable({parent})
        )
        titles = [
            node
            for node in preceding
            if node.tag == "h1" and (parent.tag != "body" or node.parent is parent)
        ]
        return set(titles[-1:])

    def _readable(self, roots: set[Element]) -> dict[Element, None]:
        """Return the roots and their descendants in document order, skipping boilerplate subtrees."""
        reachable: dict[Element, None] = {}
        for element in self._elements:
            if element in roots or (
                element.parent in reachable and not element.furniture
            ):
                reachable[element] = None
        return reachable

    def _read(self, html: str) -> None:
        block_index, after_title = 0, False
        for token in _TOKEN.finditer(html):
            _, closing, tag, attributes, text = token.groups()
            if text:
                self._runs.append((block_index, self._open, text))
                if not self._open_tags["a"]:
                    self._open.chars += len(text.strip(_LINK_SEPARATORS))
                if self._open_tags["h1"]:
                    after_title = True
                elif after_title and self._open.chars >= _PARAGRAPH_CHARS:
                    self._open.leads, after_title = True, False
            elif tag:
                tag = tag.lower()
                block_index += tag in _BLOCK_TAGS
                if closing:
                    self._end(tag)
                elif tag not in _VOID_TAGS:
                    self._start(tag, attributes)
                elif tag in _BLOCK_TAGS:
                    self._open.has_blocks = True

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while self._open_blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(self._open_blocks[-1].tag)
        elif tag == "a":
            self._end("a")
        elif attributes.endswith("/"):
            return
        element = _build_element(
            tag,
            attributes,
            self._open,
            in_code=self._open_tags["pre"] + self._open_tags["code"] > 0,
        )
        self._elements.append(element)
        self._open = element
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        """Close up to the innermost open ``tag``. Unmatched end tags are ignored; formatting tags never close blocks."""
        can_close_blocks = tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS
        while self._open_tags[tag] and (
            can_close_blocks or self._open.tag not in _BLOCK_TAGS
        ):
            closed, self._open = self._open, self._open.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                self._open_blocks.pop()
            if closed.tag == tag:
                return

    def _open_frame(self) -> None:
        """Clear the boilerplate flag on layout wrappers that enclose the main content.

        An element with content hints inside a possible layout wrapper is the main content if it has a heading
        and more text than the unflagged part of the page, provided that part has no lead paragraph of its own.
        """
        content_roots: dict[Element, Element] = {}
        chars, with_heading, unflagged_chars = Counter(), set(), 0
        for element in (element for element in self._elements if not element.excluded):
            if not element.framed:
                if element.leads:
                    return
                unflagged_chars += element.chars
            elif not element.furniture and (
                element.marked or element.parent in content_roots
            ):
                root = content_roots[element] = content_roots.get(
                    element.parent, element
                )
                chars[root] += element.chars
                if element.tag in _HEADING_TAGS:
                    with_heading.add(root)
        ancestor = next(
            (
                root
                for root, size in chars.most_common()
                if root in with_heading and size > unflagged_chars
            ),
            None,
        )
        while ancestor:
            ancestor.furniture, ancestor = False, ancestor.parent

    def _add_up(self) -> None:
        page_chars = sum(element.chars for element in self._elements)
        for element in self._elements:
            element.weight = element.chars
        for element in reversed(self._elements[1:]):
            parent = element.parent
            if element.tag in _HEADING_TAGS:
                element.heading_chars = element.chars
            if (
                element.tag in _LIST_TAGS
                and not element.furniture
                and not element.chars
            ):
                parent.listed_links += element.links
            element.furniture = _is_boilerplate(element, page_chars)
            if not element.furniture:
                parent.chars += element.chars
                parent.heading_chars += element.heading_chars
                parent.links += element.links
                parent.titled |= element.titled
                parent.leads |= element.leads
                parent.has_blocks |= element.has_blocks or element.tag in _BLOCK_TAGS
                parent.holds_main |= element.holds_main
                parent.weight += element.weight * (
                    _SCORE_DECAY if element.is_container else 1
                )


def _build_element(
    tag: str, attributes: str, parent: Element, in_code: bool
) -> Element:
    element = Element(
        tag,
        parent,
        furniture=tag in _BOILERPLATE_TAGS,
        marked=tag in ("article", "main"),
    )
    element.header, element.titled, element.holds_main = (
        tag == "header",
        tag == "h1",
        tag == "main",
    )
    element.links, hints = int(tag == "a"), _BOILERPLATE_TAGS & {tag}
    if (
        tag not in ("html", "body")
        and not in_code
        and _RELEVANT_ATTRIBUTE.search(attributes)
    ):
        attr_map = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        class_selectors = [
            f".{name}" for name in sorted(attr_map.get("class", "").split())
        ]
        words = {
            attr_map.get("role"),
            *map(str.lower, _NAME_WORD.findall(attr_map.get("itemprop", ""))),
        }
        for selector in [
            *class_selectors,
            *(f"#{name}" for name in attr_map.get("id", "").split()),
        ]:
            if _QUALIFIERS.isdisjoint(
                parts := [part.lower() for part in _NAME_WORD.findall(selector)]
            ):
                element.names += selector
                words.update(parts)
        if tag not in _HEADING_TAGS:
            hints |= _BOILERPLATE_WORDS & words
            element.marked |= not _CONTENT_WORDS.isdisjoint(words)
            element.header |= _BOILERPLATE_WORDS & words == {"header"}
        if (
            "hidden" in attr_map
            or attr_map.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attr_map.get("style", ""))
        ):
            hints.add("hidden")
    element.furniture = bool(hints)
    element.framed = parent.framed or element.furniture
    element.excluded = parent.excluded or (
        element.furniture and not (tag in _CONTAINER_TAGS and hints <= _LAYOUT_HINTS)
    )
    element.path_hash = parent.path_hash
    if tag in _CONTAINER_TAGS:
        element.path_hash = (
            xxh3_64_intdigest(element.step.encode(), parent.path_hash) >> 1
        )
    return element


def _is_boilerplate(element: Element, page_chars: int) -> bool:
    """Classify an element using its aggregated content, which can override its tag and attribute hints."""
    if element.holds_main or (
        element.header and element.heading_chars and element.parent.tag == "article"
    ):
        return False
    if element.furniture:
        is_article_header = element.header and element.parent.marked
        is_page_wrapper = not element.header and 2 * element.chars > page_chars
        return not (element.titled and (is_article_header or is_page_wrapper))
    only_links = element.links > 1 and not element.chars
    only_headings = element.chars == element.heading_chars and not (
        element.titled or element.marked
    )
    links_with_heading = element.listed_links > 1 and only_headings
    return (only_links or links_with_heading) and (
        element.tag in _LIST_TAGS or element.tag in ("div", "section")
    )
