"""Segment an HTML page into text blocks annotated with their markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from threadmill.functions.links import shorten_numeric_charrefs

# HTML tag groups: void (no end tag), block-level, not rendered as text, and boilerplate surrounding the article.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are implicitly closed by the next start tag of the same type.
_OPTIONAL_END_TAGS = frozenset("dd dt li p td th tr".split())
# Keywords in a class, id or role attribute that indicate menus, notices, ads and comments.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Class names that describe the layout or topic rather than the element's purpose, e.g. has-sidebar or tag-social.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_IDENTIFIER_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ElementContext(NamedTuple):
    """An open element and the flags that apply to its content.

    ``form`` is tracked separately from ``furniture`` (boilerplate) because a form may wrap the entire page.
    """

    tag: str = ""
    unseen: bool = False
    furniture: bool = False
    form: bool = False
    main: bool = False
    article: bool = False
    heading: bool = False
    link: bool = False


@dataclass
class TextBlock:
    """A block of visible text. ``closeness`` is the number of ancestor elements shared with the previous block."""

    text: str
    link_density: float
    context: ElementContext
    closeness: int


def _child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None]
) -> ElementContext:
    is_hidden = has_keyword = False
    is_main = tag == "main" or attributes.get("role") == "main"
    if attributes:
        identifiers = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        tokens = _IDENTIFIER_WORD.findall(_DESCRIPTIVE_CLASS.sub("", identifiers))
        has_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, tokens))
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
    # A header inside an article contains its title, so the tag alone does not make it boilerplate.
    is_boilerplate = (
        has_keyword
        or tag in _BOILERPLATE_TAGS
        and not (tag == "header" and (parent.article or parent.main))
    )
    return ElementContext(
        tag,
        parent.unseen or is_hidden or tag in _NON_TEXT_TAGS,
        (parent.furniture or is_boilerplate) and not is_main,
        (parent.form or tag == "form") and not (is_main or tag == "article"),
        parent.main or is_main,
        parent.article or tag == "article",
        parent.heading or tag in _HEADING_TAGS,
        parent.link or tag == "a" and "href" in attributes,
    )


class _BlockCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open = [ElementContext()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._first: tuple[ElementContext, int] | None = None
        self._link_chars = self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
            if (
                (current_tag := self._open[-1].tag) == "p"
                or current_tag == tag
                and tag in _OPTIONAL_END_TAGS
            ):
                self.handle_endtag(current_tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open.append(_child_context(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed descendants. An unmatched end tag closes no elements."""
        if self._open_tags[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1
            self._shallowest = min(self._shallowest, len(self._open) - 1)
        if tag == "br":
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.unseen:
            return
        if visible_text := data.strip():
            if self._first and self._first[0].furniture != context.furniture:
                self.end_block()
            self._first = self._first or (context, self._shallowest)
            self._shallowest = len(self._open) - 1
            self._link_chars += (
                len(" ".join(visible_text.split())) if context.link else 0
            )
        self._pieces.append(data)

    def end_block(self) -> None:
        if self._first:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                TextBlock(text, self._link_chars / len(text), *self._first)
            )
        self._pieces, self._first, self._link_chars = [], None, 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat an unknown ``<![...]>`` section as a comment instead of failing to parse the page."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed."""
    collector = _BlockCollector()
    collector.feed(shorten_numeric_charrefs(html.removeprefix("\ufeff")))
    # Flush the parser's remaining buffer as text, unless it is a truncated tag or comment.
    if not re.match("<[a-zA-Z/!?]", collector.rawdata):
        collector.close()
    collector.end_block()
    return collector.blocks
