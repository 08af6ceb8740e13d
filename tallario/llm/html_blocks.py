"""Parse a web page into text blocks and containers, and score how likely each container is to hold the main content.

The parser tolerates common markup errors: unclosed tags, unmatched tags and truncation at any point. Nesting depth is
unlimited: articles, boilerplate and hidden blocks are detected by the same rules at every level.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import xxhash

SCORE_DECAY = 0.5
ARTICLE_BONUS = 3.0

# HTML tags grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p "
        "pre summary table tbody tfoot th thead tr ul".split()
    )
)
BOILERPLATE_EXEMPT_TAGS = HEADING_TAGS | {"main"}
# Without a class or an id, these tags give no indication of their content.
GENERIC_CONTAINER_TAGS = frozenset("center div td".split())
DOCUMENT_TAGS = frozenset("html head body".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
# Maps each start tag to the open tags it implicitly closes.
IMPLIED_END_TAGS = {
    tag: group
    for group in ({"li"}, {"dd", "dt"}, {"td", "th"}, {"tr"})
    for tag in group
}
LIST_TAGS = frozenset("dl menu ol table ul".split())

# Keywords in a class, id or role that indicate boilerplate or article content, and qualifiers that only describe layout.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
QUALIFIER_KEYWORDS = frozenset("category has no tag with without".split())

MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncate numeric character references to avoid Python's int conversion limit. Eight digits exceed any code point.
LONG_CHARREF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{8})[0-9]*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's ``blocks[first:end]``. ``path`` is a hash of its DOM path from the root."""

    tag: str
    step: str
    path: int
    parent: Element | None
    outer_container: Element | None
    first: int
    end: int = 0
    is_furniture: bool = False
    is_suspect: bool = False
    is_article: bool = False
    in_article: bool = False
    score: float = 0.0

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent

    def spelled_path(self) -> str:
        """Return the normalised DOM path as a string, such as ``body/div.page/article.post``."""
        return "/".join(reversed([element.step for element in self.lineage()]))


@dataclass
class Block:
    """A run of text between block-level tags. ``prose`` counts its non-whitespace characters outside links."""

    text: str
    prose: int
    owner: Element
    is_furniture: bool = False


class Page:
    """A parsed page with its ``blocks`` and ``containers`` in document order. The first container is the root."""

    def __init__(self, markup: str):
        self.blocks: list[Block] = []
        self.containers = [Element("body", "body", 0, None, None, 0)]
        self._open = [self.containers[0]]
        self._marked = []
        # Index the stack of open elements by tag to avoid a linear scan on every lookup.
        self._depths: dict[str, list[int]] = defaultdict(list, body=[0])
        self._texts: list[str] = []
        self._linked, self._in_link = 0, False
        self._muted: list[str] = []
        self._read(markup)
        self._close_to(0)
        self._mark_furniture()
        self._score()

    def best_container(self) -> Element:
        """Return the top-scoring container, expanded where possible to its article or to include its headline."""
        best = max(self.containers, key=lambda container: container.score)
        for ancestor in best.lineage():
            if ancestor.tag == "article":
                return ancestor
        if self._has_headline(best):
            return best
        matches = [
            container for container in self.containers if container.path == best.path
        ]
        match_owners = {
            block.owner
            for container in matches
            for block in self.blocks[container.first : container.end]
        }
        child, has_headline = best, False
        for ancestor in best.lineage():
            surrounding_blocks = (
                self.blocks[ancestor.first : child.first]
                + self.blocks[child.end : ancestor.end]
            )
            owners = [
                block.owner for block in surrounding_blocks if not block.is_furniture
            ]
            if any(
                owner.tag not in HEADING_TAGS and owner not in match_owners
                for owner in owners
            ):
                break
            has_headline |= any(owner.tag == "h1" for owner in owners)
            if has_headline and (ancestor.tag in CONTAINER_TAGS or not ancestor.parent):
                return ancestor
            child = ancestor
        return best

    def main_text(self, content_paths: Sequence[int] = ()) -> str:
        """Return the text under the first matching content path, falling back to the best container's path."""
        page_paths = {container.path for container in self.containers}
        path = next((path for path in content_paths if path in page_paths), None)
        path = self.best_container().path if path is None else path
        matches = [container for container in self.containers if container.path == path]
        if matches[0].step in GENERIC_CONTAINER_TAGS:
            matches = [
                max(
                    matches,
                    key=lambda container: container.score
                    * (1 + self._has_headline(container)),
                )
            ]
        blocks = (
            block
            for container in matches
            for block in self.blocks[container.first : container.end]
        )
        # If the selected container is the page root, treat link-only blocks as navigation and drop them.
        return "\n".join(
            block.text
            for block in blocks
            if not block.is_furniture and (path or block.prose)
        )

    def _has_headline(self, container: Element) -> bool:
        blocks = self.blocks[container.first : container.end]
        return any(
            block.owner.tag == "h1" and not block.is_furniture for block in blocks
        )

    def _read(self, markup: str) -> None:
        pos = 0
        while match := MARKUP_PATTERN.search(markup, pos):
            self._add_text(markup[pos : match.start()])
            closing_slash, tag, attributes = match.groups()
            pos, tag = match.end(), (tag or "").lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in RAW_TEXT_TAGS:
                end = (
                    match
                    if attributes.endswith("/")
                    else re.compile(rf"(?i)</{tag}\b[^>]*>?").search(markup, pos)
                )
                pos = end.end() if end else len(markup)
            elif tag and tag not in DOCUMENT_TAGS:
                self._start_tag(tag, attributes)
        self._add_text(markup[pos:])

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            self._texts.append(
                html.unescape(
                    LONG_CHARREF_PATTERN.sub(r"\1", text) if "&#" in text else text
                )
            )
            if self._in_link:
                self._linked += len("".join(self._texts[-1].split()))

    def _end_block(self) -> None:
        if words := "".join(self._texts).split():
            text = " ".join(words)
            self.blocks.append(
                Block(text, len(text) - len(words) + 1 - self._linked, self._open[-1])
            )
        self._texts, self._linked = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        selector, keywords, hidden = (
            _parse_attributes(attributes) if attributes else ("", frozenset(), False)
        )
        self_closing = (
            tag in VOID_TAGS or tag not in BLOCK_TAGS and attributes.endswith("/")
        )
        if self._muted and self._muted[0] in BOILERPLATE_TAGS:
            self._muted += [tag] * (tag == self._muted[0] and not self_closing)
        elif tag not in BLOCK_TAGS:
            self._in_link |= tag == "a"
            skip_text = (
                tag == self._muted[0]
                if self._muted
                else hidden
                or tag in BOILERPLATE_TAGS
                or keywords & BOILERPLATE_KEYWORDS
            )
            self._muted += [tag] * bool(skip_text and not self_closing)
        else:
            self._end_block()
            if not self_closing:
                self._muted = []
                self._end_implied(tag)
                self._open_element(tag, selector, keywords, hidden)

    def _open_element(
        self, tag: str, selector: str, keywords: frozenset[str], hidden: bool
    ) -> None:
        parent, step = self._open[-1], tag + selector
        path = xxhash.xxh3_64_intdigest(step.encode(), parent.path) >> 1
        element = Element(
            tag, step, path, parent, _get_container(parent), len(self.blocks)
        )
        element.is_furniture = hidden or tag in BOILERPLATE_TAGS
        element.is_suspect = (
            tag == "form"
            or tag not in BOILERPLATE_EXEMPT_TAGS
            and not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
        )
        element.is_article = tag in ("article", "main") or not keywords.isdisjoint(
            ARTICLE_KEYWORDS
        )
        element.in_article = element.is_article or parent.in_article
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in CONTAINER_TAGS:
            self.containers.append(element)
        if element.is_furniture or element.is_suspect:
            self._marked.append(element)

    def _end_implied(self, tag: str) -> None:
        if self._open[-1].tag == "p" or self._open[-1].tag in HEADING_TAGS:
            self._close_to(len(self._open) - 1)
        if tag in IMPLIED_END_TAGS and (
            depth := self._innermost(IMPLIED_END_TAGS[tag])
        ) > self._innermost(LIST_TAGS):
            self._close_to(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._muted and tag == self._muted[0]:
            self._muted.pop()
        elif tag in BLOCK_TAGS and not (
            self._muted and self._muted[0] in BOILERPLATE_TAGS
        ):
            self._end_block()
            self._muted = []
            if depths := self._depths[tag]:
                self._close_to(depths[-1])

    def _close_to(self, depth: int) -> None:
        self._end_block()
        for element in self._open[depth:]:
            element.end = len(self.blocks)
            self._depths[element.tag].pop()
        del self._open[depth:]

    def _mark_furniture(self) -> None:
        """Flag boilerplate blocks.

        Forms and keyword matches count as boilerplate unless they wrap a headline and most of the non-link text.
        """
        cum_chars = [0, *accumulate(block.prose for block in self.blocks)]
        cum_h1 = [0, *accumulate(int(block.owner.tag == "h1") for block in self.blocks)]
        # Elements are in document order, so each can skip blocks an ancestor already flagged under the same rule.
        marked_until = {False: 0, True: 0}
        for element in self._marked:
            start, end = element.first, element.end
            wraps_article = (
                cum_h1[end] > cum_h1[start]
                and cum_chars[end] - cum_chars[start] > cum_chars[-1] / 2
            )
            if wraps_article and not element.is_furniture:
                continue
            is_article_header = "header" in element.step and element.in_article
            for block in self.blocks[max(start, marked_until[is_article_header]) : end]:
                block.is_furniture |= not (
                    is_article_header and block.owner.tag in HEADING_TAGS
                )
            marked_until[is_article_header] = max(marked_until[is_article_header], end)

    def _score(self) -> None:
        """Score containers by non-link text length, propagating to ancestors with ``SCORE_DECAY`` per level."""
        for block in self.blocks:
            if not block.is_furniture:
                _get_container(block.owner).score += block.prose
        for container in reversed(self.containers[1:]):
            _get_container(container.parent).score += SCORE_DECAY * container.score
            container.score *= ARTICLE_BONUS if container.is_article else 1


def _get_container(element: Element) -> Element:
    return (
        element if element.tag in CONTAINER_TAGS else element.outer_container or element
    )


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return a tag's selector, the keywords in its class, id and role, and whether it is hidden.

    The selector is built from the sorted classes, falling back to the id and role, with digits removed.
    """
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = [
        NAME_PART_PATTERN.findall(name) for name in values.get("class", "").split()
    ]
    classes = [
        parts
        for parts in classes
        if parts and parts[0].lower() not in QUALIFIER_KEYWORDS
    ]
    names = [
        *classes,
        NAME_PART_PATTERN.findall(f"{values.get('id', '')} {values.get('role', '')}"),
    ]
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    selector = "".join(sorted({"." + "-".join(parts).lower() for parts in classes}))
    if not selector and names[-1]:
        selector = "#" + "-".join(names[-1]).lower()
    return (
        selector,
        frozenset(part.lower() for parts in names for part in parts),
        bool(hidden),
    )
