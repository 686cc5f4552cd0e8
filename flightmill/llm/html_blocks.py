"""Parse HTML into text blocks within nested containers, removing boilerplate."""

import re
from dataclasses import dataclass, field
from html import unescape

# Match a comment, declaration, raw-text element or tag. Unclosed markup extends to the end of the
# page, so no part of a malformed page is scanned twice.
ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Long numbers in a class or id are page-specific; short ones, as in "col-8", describe the layout.
SERIAL_NUMBER_RE = re.compile(r"[0-9]{3,}")
HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTAINER_TAGS = frozenset("article center div main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
WIDGET_TAGS = frozenset("audio button canvas object select svg template video".split())
BLOCK_TAGS = (HEADINGS | CONTAINER_TAGS | BOILERPLATE_TAGS).union(
    "address blockquote body br caption dd details dl dt fieldset figcaption figure hr".split(),
    "li ol p pre summary table th tr ul".split(),
)

# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in class names, ids and roles that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Names containing these words, such as "has-sidebar", describe the page rather than the element.
STATE_WORDS = frozenset("has no with without category tag".split())


@dataclass(slots=True)
class Container:
    """A candidate article element spanning a range of blocks. ``step`` is its DOM path segment."""

    step: str
    parent: int
    start: int
    stop: int = 0
    named_article: bool = False
    in_article: bool = False


@dataclass(slots=True)
class Block:
    """A paragraph, heading, list item or table cell, with the index of its innermost container."""

    text: str
    linked_chars: int
    container: int
    is_heading: bool


@dataclass(slots=True)
class Page:
    """Blocks and containers in document order. The first container is the page root."""

    blocks: list[Block] = field(default_factory=list)
    containers: list[Container] = field(default_factory=lambda: [Container("", -1, 0)])


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser's open-element stack, with state inherited from its ancestors."""

    tag: str
    block_tag: str = ""
    container: int = 0
    dropped: bool = False
    headings_only: bool = False


def parse_page(html: str) -> Page:
    """Parse any string as HTML in linear time."""
    parser, position = _PageParser(), 0
    for match in MARKUP_RE.finditer(html):
        start, end = match.span()
        if start > position:
            parser.add_text(html[position:start])
        position = end
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        self.open = [_OpenElement("")]
        self.open_counts: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked_chars = 0

    def add_text(self, raw_text: str) -> None:
        element = self.open[-1]
        if not (element.dropped or element.headings_only):
            self.parts.append(unescape(raw_text))
            if self.open_counts.get("a"):
                self.linked_chars += len(self.parts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self.open[-1].block_tag, ()):
                self.end(self.open[-1].block_tag)
        if tag in VOID_TAGS or (attributes.endswith("/") and tag in WIDGET_TAGS):
            return
        parent = self.open[-1]
        block_tag = tag if is_block else parent.block_tag
        element = _OpenElement(tag, block_tag, parent.container, parent.dropped)
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        if tag == "main" or not parent.dropped:
            self.classify(element, parent, attributes)
        self.open.append(element)
        self.open_counts[tag] = self.open_counts.get(tag, 0) + 1

    def classify(
        self, element: _OpenElement, parent: _OpenElement, attributes: str
    ) -> None:
        """Determine whether an element is boilerplate, and register it if it is a container."""
        tag = element.tag
        in_article = bool(self.open_counts.get("article"))
        classes, keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ([], set(), False)
        )
        boilerplate_markers = (
            set() if tag in ("html", "body", "main") else keywords & BOILERPLATE_WORDS
        )
        if tag in BOILERPLATE_TAGS:
            boilerplate_markers.add(tag)
        # An article's own header contains its title along with bylines and other metadata.
        is_article_header = boilerplate_markers == {"header"} and (
            tag in HEADINGS or in_article
        )
        element.headings_only = (
            is_article_header or parent.headings_only
        ) and tag not in HEADINGS
        element.dropped = (
            is_hidden
            or tag in WIDGET_TAGS
            or (bool(boilerplate_markers) and not is_article_header)
        )
        if tag in CONTAINER_TAGS and not element.dropped:
            container = Container(
                ".".join([tag, *classes]), parent.container, len(self.page.blocks)
            )
            container.named_article = tag in ARTICLE_WORDS or bool(
                keywords & ARTICLE_WORDS
            )
            container.in_article = tag == "article" or in_article
            element.container = len(self.page.containers)
            self.page.containers.append(container)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.open_counts.get(tag):
            while self.close_innermost() != tag:
                continue

    def close_innermost(self) -> str:
        tag = self.open[-1].tag
        if tag in BLOCK_TAGS:
            self.end_block()
        self.page.containers[self.open.pop().container].stop = len(self.page.blocks)
        self.open_counts[tag] -= 1
        return tag

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                container = self.open[-1].container
                is_heading = self.open[-1].block_tag in HEADINGS
                self.page.blocks.append(
                    Block(text, self.linked_chars, container, is_heading)
                )
            self.parts, self.linked_chars = [], 0

    def finish(self) -> Page:
        self.end_block()
        for element in self.open:
            self.page.containers[element.container].stop = len(self.page.blocks)
        return self.page


def _parse_attributes(attributes: str) -> tuple[list[str], set[str], bool]:
    """Return an element's normalized classes and ids, its keywords, and whether it is hidden."""
    values = {
        name.lower(): "".join(groups)
        for name, *groups in ATTRIBUTE_RE.findall(attributes)
    }
    classes, keywords = set(), set()
    for attribute in ("class", "id", "role"):
        for name in values.get(attribute, "").split():
            parts = [part.lower() for part in NAME_PART_RE.findall(name)]
            if parts and STATE_WORDS.isdisjoint(parts):
                keywords.update(parts)
                if attribute != "role":
                    classes.add(SERIAL_NUMBER_RE.sub("#", name.lower()))
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_RE.search(values.get("style", "")))
    )
    return sorted(classes), keywords, is_hidden
